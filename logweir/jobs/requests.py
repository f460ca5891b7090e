"""A table of HTTP requests parsed from server logs, and hourly metrics per route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.text import ascii_lower
from logweir.functions.times import HOUR, floor_time
from logweir.operators.lookup import lookup
from logweir.operators.series import Series, total
from logweir.sources.storage import materialize
from logweir.sources.stored import StoredTable

_WHITESPACE_PATTERN = r"[ \t\r\n]"
# The prefix of a request line, in any ASCII case and spacing: 'GET /users/7 answered 200 in 31 ms'.
_REQUEST_TOKEN_PATTERNS = (
    "[a-z]++",
    r"/[^ \t\r\n]*+",
    "answered",
    "[0-9]{3}",
    "in",
    "[0-9]{1,9}",
    "ms",
)
_REQUEST_PATTERN = (
    rf"(?i)\A{_WHITESPACE_PATTERN}*+("
    + f"{_WHITESPACE_PATTERN}++".join(_REQUEST_TOKEN_PATTERNS)
    + ")"
)
_PERCENTILES = (50, 95)


def request_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table for the output of `parse_requests`, partitioned by event date."""
    source_schema = "record_id bigint, server_id bigint, event_time timestamp"
    schema = f"{source_schema}, http_method string, path string, status int, duration_ms bigint"
    return StoredTable(spark, path, schema, "event_time")


def parse_requests(logs: DataFrame) -> DataFrame:
    """Parse records whose message starts with a request line into typed, deduplicated rows."""
    request = F.explode(
        F.regexp_extract_all("message", F.lit(_REQUEST_PATTERN), 1)
    ).alias("request")
    requests = logs.select("record_id", "server_id", "event_time", request)
    tokens = F.split(ascii_lower("request"), f"{_WHITESPACE_PATTERN}+")
    fields = dict(
        http_method=tokens[0],
        path=tokens[1],
        status=tokens[3].cast("int"),
        duration_ms=tokens[5].cast("long"),
    )
    return requests.withColumns(fields).drop("request").distinct()


def compute_route_metrics(requests: DataFrame) -> DataFrame:
    """Compute request counts, error counts and exact latency percentiles per UTC hour, method and route.

    A route is a path with numeric segments replaced by '#'. Percentiles are computed from each route's duration
    histogram, so a high-traffic route costs no more than a low-traffic one.
    """
    group_keys = ["hour_start", "http_method", "route"]
    count = F.col("count")
    route = F.regexp_replace("path", r"(?<=/)[0-9]++(?![^/])", "#").alias("route")
    histogram = requests.groupBy(
        floor_time("event_time", HOUR).alias(group_keys[0]),
        "http_method",
        route,
        "duration_ms",
    ).agg(
        F.count("*").alias("count"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
    )
    histogram = materialize(
        histogram.withColumn("group", F.xxhash64(*group_keys)), "durations"
    )
    cumulative_df = (
        Series.balanced(histogram, ["group"], ["duration_ms"])
        .preceding(faster=total(count))
        .rows
    )
    with_totals_df = lookup(
        cumulative_df,
        histogram.groupBy("group").agg(F.sum(count).alias("requests")),
        ["group"],
        ["duration_ms"],
    )
    percentile_conditions = {
        percentile: 100 * (F.col("faster") + count) >= percentile * F.col("requests")
        for percentile in _PERCENTILES
    }
    return with_totals_df.groupBy(*group_keys, "requests").agg(
        F.sum("client_errors").alias("client_errors"),
        F.sum("server_errors").alias("server_errors"),
        *(
            F.min(F.when(condition, F.col("duration_ms"))).alias(f"p{percentile}_ms")
            for percentile, condition in percentile_conditions.items()
        ),
        F.max("duration_ms").alias("max_ms"),
    )
