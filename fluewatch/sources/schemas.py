"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

INPUT_SCHEMAS = {
    "t_signal": "signal_no string, signal_name string, customer_id bigint, signal_type int, category_id int",
    "t_device_signal": "signal_no string, device_no string",
    "t_device": "device_no string, device_name string, branch_factory string, customer_id bigint, type_id bigint",
    "exceed": "row_key binary, cells map<string,binary>",
    "readings": "signal_no string, ts timestamp, val string, stored_at timestamp",
    "job_runs": "run_id bigint, fired_at timestamp",
    "lookup_requests": "request_id bigint, requested_at timestamp, route string, customer_id bigint",
    "device_changes": (
        "change_id bigint, changed_at timestamp, op string, device_no string, device_name string, "
        "branch_factory string, customer_id bigint, type_id bigint"
    ),
    "emission_limits": (
        "device_no string, category_id int, limit_value double, valid_from timestamp, valid_to timestamp"
    ),
}

# Source types that can be losslessly upcast to each declared type.
_UPCASTABLE_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("float",),
}


class SchemaMismatchError(ValueError):
    """A declared column is missing from an input or has an incompatible type."""


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate `df` against the table's schema, then select and cast the declared columns.

    Passing the schema to the reader is not enough: it fills missing columns with nulls, so the
    reports would come out empty instead of failing.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    expected_types = {
        f.name: f.dataType.simpleString()
        for f in StructType.fromDDL(INPUT_SCHEMAS[table_name])
    }
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) not in (dtype, *_UPCASTABLE_TYPES.get(dtype, ()))
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in expected_types.items()
        )
    )
