"""Serialize reports to JSON messages for downstream consumers and response documents for customers.

Records are serialized in their current partition. For an outbox, rows are first repartitioned to the task that
writes their message, so no JSON is shuffled. Message size grows with a customer's device count; use
`build_paged_messages` to bound it.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.labels import first_matching_label
from fluewatch.operators.reports import REPORT_COLUMNS
from fluewatch.plans.joins import lookup_join
from fluewatch.plans.ordering import add_running_total

# The topic name for each report, appended to the caller's prefix.
TOPICS = {"device": "by_device", "branch": "by_subfactory", "factory": "by_factory"}
# The status code and message ("success") of a response document.
SUCCESS_CODE = 0
SUCCESS_MESSAGE = "成功"

_MESSAGE_KEY_COLUMNS = ("report", "hour_start", "customer_id")


@dataclass(frozen=True)
class MessageFormat:
    """Publishing options: the topic prefix and an optional page size for splitting large messages."""

    topic_prefix: str = ""
    records_per_page: int | None = None

    def render(self, reports: DataFrame) -> DataFrame:
        if self.records_per_page is None:
            return report_messages(reports, self.topic_prefix)
        return build_paged_messages(reports, self.records_per_page, self.topic_prefix)

    def outbox(self, reports: DataFrame) -> DataFrame:
        """Build the same messages as `render`, without pagination columns and range-partitioned by hour and customer."""
        partition_keys = ["hour_start", "customer_id", "report"]
        if self.records_per_page is None:
            return report_messages(
                reports.repartitionByRange(*partition_keys), self.topic_prefix
            )
        partitioned = _add_page_number(
            reports, self.records_per_page
        ).repartitionByRange(*partition_keys, "page")
        return _format_page_messages(
            _collect_record_arrays(partitioned, [*_MESSAGE_KEY_COLUMNS, "page"]),
            self.topic_prefix,
        )


UNPAGINATED_FORMAT = MessageFormat()


def _collect_record_arrays(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate combined report rows by `keys` into `n_records` and `records`, a JSON array sorted by device or branch."""
    record = F.coalesce(
        *(
            F.when(
                F.col("report") == report,
                F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}),
            )
            for report, columns in REPORT_COLUMNS.items()
        )
    )
    entry = F.struct(
        F.coalesce("device_no", "branch_factory").alias("position"),
        record.alias("record"),
    )
    sorted_records = F.sort_array(F.collect_list("entry"))["record"]
    json_array = F.concat(F.lit("["), F.array_join(sorted_records, ","), F.lit("]"))
    serialized = reports.select(*keys, entry.alias("entry"))
    return serialized.groupBy(*keys).agg(
        F.count("*").alias("n_records"), json_array.alias("records")
    )


def _build_topic(prefix: str) -> Column:
    topics = {
        prefix + name: F.col("report") == report for report, name in TOPICS.items()
    }
    return first_matching_label(topics).alias("topic")


def _build_message_key() -> Column:
    customer = F.coalesce(F.col("customer_id").cast("string"), F.lit("unowned"))
    return F.concat_ws("/", F.unix_seconds("hour_start"), customer).alias("key")


def report_messages(reports: DataFrame, topic_prefix: str = "") -> DataFrame:
    """Build one message per report, hour and customer, with `topic`, `key` and `value` for Spark's Kafka sink."""
    return _collect_record_arrays(reports, _MESSAGE_KEY_COLUMNS).select(
        _build_topic(topic_prefix),
        "hour_start",
        "customer_id",
        _build_message_key(),
        "n_records",
        F.col("records").alias("value"),
    )


def build_paged_messages(
    reports: DataFrame, records_per_page: int, topic_prefix: str = ""
) -> DataFrame:
    """Build messages like `report_messages`, split into ordered pages of at most `records_per_page` records.

    The key includes the page number but not the page count, so a republished page replaces its previous version.
    No task has to hold all of a customer's records. Reads `reports` several times.
    """
    pages = _collect_record_arrays(
        _add_page_number(reports, records_per_page), [*_MESSAGE_KEY_COLUMNS, "page"]
    ).select("*", _build_message_key())
    n_pages = F.ceil(F.count("*") / records_per_page).cast("int").alias("n_pages")
    page_counts = reports.groupBy("report", _build_message_key()).agg(n_pages)
    with_page_counts = lookup_join(
        pages, page_counts.filter("n_pages > 1"), ["report", "key"], "left"
    ).fillna({"n_pages": 1})
    return _format_page_messages(with_page_counts, topic_prefix, "page", "n_pages")


def _add_page_number(reports: DataFrame, records_per_page: int) -> DataFrame:
    if records_per_page < 1:
        raise ValueError("a page holds at least one record")
    keyed = reports.select("*", _build_message_key())
    numbered = add_running_total(
        keyed, "number", F.lit(1), ["report", "key"], ["device_no", "branch_factory"]
    )
    return numbered.select(
        *reports.columns,
        F.ceil(F.col("number") / records_per_page).cast("int").alias("page"),
    )


def _format_page_messages(
    pages: DataFrame, topic_prefix: str, *extra_columns: str
) -> DataFrame:
    key = F.concat_ws("/", _build_message_key(), "page").alias("key")
    value = F.col("records").alias("value")
    return pages.select(
        _build_topic(topic_prefix),
        "hour_start",
        "customer_id",
        *extra_columns,
        key,
        "n_records",
        value,
    )


def add_response_document(
    requests: DataFrame, reports: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `n_records` and a response `document` built from the combined report rows matching each request on `keys`.

    Requests with no matching rows get a success response with an empty data array.
    """
    json_prefix = f'{{"code":{SUCCESS_CODE},"msg":{json.dumps(SUCCESS_MESSAGE, ensure_ascii=False)},"data":'
    return requests.join(
        _collect_record_arrays(reports, keys), list(keys), "left"
    ).select(
        *requests.columns,
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
        F.concat(
            F.lit(json_prefix), F.coalesce("records", F.lit("[]")), F.lit("}")
        ).alias("document"),
    )


def customer_documents(
    reports: DataFrame, customers: DataFrame, hour_start: Column
) -> DataFrame:
    """Build one response document per customer and report, given the combined reports for `hour_start`."""
    report_type = F.explode(F.lit(list(REPORT_COLUMNS))).alias("report")
    requests = customers.select(
        "customer_id", report_type, hour_start.alias("hour_start")
    )
    return add_response_document(requests, reports, ["customer_id", "report"])
