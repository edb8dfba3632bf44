"""Metric names and the codes that identify them in a plant's catalog."""

from collections.abc import Mapping
from dataclasses import dataclass, field

POLLUTANTS = ("so2", "nox", "tdc")
FLOW = "gasflow"
METRICS = (*POLLUTANTS, FLOW)

# A stack is considered stopped when its mean gas flow is at or below this threshold.
RUNNING_FLOW_THRESHOLD = 1000.0


@dataclass(frozen=True)
class CatalogCodes:
    """Catalog codes that identify metrics, inlet sensors and stacks."""

    # The category_id of sulphur dioxide, nitrogen oxides, dust and gas flow sensors.
    categories: Mapping[str, int] = field(
        default_factory=lambda: {"so2": 17, "nox": 18, "tdc": 19, "gasflow": 113}
    )
    # Both keywords mean "inlet". Inlet sensors are upstream of gas cleaning, so they do not measure emissions.
    inlet_words: tuple[str, ...] = ("进口", "入口")
    # The type_id of stacks, the only devices whose gas flow leaves the plant.
    stack_type_id: int = 1539730750575002


DEFAULT_CODES = CatalogCodes()
