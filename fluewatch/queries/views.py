"""Inputs and intermediate DataFrames shared across queries."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fluewatch.functions.clock import DEFAULT_CLOCK, ReportClock
from fluewatch.operators.catalog import (
    Catalog,
    get_reportable_sensors,
    filter_linked_sensors,
    get_pollutant_sensors,
    get_registered_devices,
)
from fluewatch.operators.compliance import compute_hourly_limits
from fluewatch.operators.hourly import (
    compute_device_flows,
    compute_device_means,
    compute_signal_totals,
)
from fluewatch.operators.reports import compute_emissions_from_totals
from fluewatch.plans.lineage import new_scratch_dir
from fluewatch.sources.database import Database
from fluewatch.sources.inputs import InputTables
from fluewatch.sources.store import TableStore


def open_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    return TableStore(spark, output_dir or new_scratch_dir(spark, "tables"))


@dataclass(frozen=True)
class CatalogSource:
    """Source of a job's catalog: a database, the output of `snapshot_catalog`, or the input directory (default)."""

    jdbc_url: str | None = field(default=None, repr=False)
    jdbc_partitions: int = 1
    snapshot_dir: str | None = None

    def inputs(
        self, spark: SparkSession, data_dir: str, **path_overrides: str | None
    ) -> InputTables:
        database = (
            Database(self.jdbc_url, partitions=self.jdbc_partitions)
            if self.jdbc_url
            else None
        )
        return InputTables(
            spark,
            data_dir,
            database,
            snapshot_dir=self.snapshot_dir,
            elsewhere=path_overrides,
        )


FILE_CATALOG_SOURCE = CatalogSource()


class Views:
    """Common intermediate DataFrames for one input directory. Only the catalog is materialized eagerly."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        catalog: CatalogSource = FILE_CATALOG_SOURCE,
        clock: ReportClock = DEFAULT_CLOCK,
    ):
        self.inputs = catalog.inputs(spark, data_dir)
        self.clock = clock

    @cached_property
    def catalog(self) -> Catalog:
        return self.inputs.catalog()

    @cached_property
    def readings(self) -> DataFrame:
        return self.inputs.readings()

    @cached_property
    def sensors(self) -> DataFrame:
        return get_reportable_sensors(self.catalog)

    @cached_property
    def devices(self) -> DataFrame:
        return get_registered_devices(self.catalog)

    @cached_property
    def limits(self) -> DataFrame:
        return compute_hourly_limits(self.inputs.emission_limits(), self.inputs.codes)

    @cached_property
    def totals(self) -> DataFrame:
        return compute_signal_totals(self.readings, self.clock)

    @cached_property
    def means(self) -> DataFrame:
        return compute_device_means(self.totals, self.sensors)

    @cached_property
    def concentrations(self) -> DataFrame:
        """Hourly mean pollutant concentrations from sensors linked to a device."""
        return compute_device_means(
            self.totals, filter_linked_sensors(get_pollutant_sensors(self.catalog))
        )

    @cached_property
    def flows(self) -> DataFrame:
        return compute_device_flows(self.totals, self.sensors)

    @cached_property
    def emissions(self) -> DataFrame:
        return compute_emissions_from_totals(self.totals, self.catalog)
