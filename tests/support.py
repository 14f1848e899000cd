"""Shared test helpers and builders for event lines and criteria. All personal data is synthetic."""

import io
import json
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq

from scrubline.layout import FIELDS
from scrubline.operators.criteria import CRITERIA_SCHEMA, valid_criteria
from scrubline.session import BROADCAST_BYTES_KEY, FILTER_BYTES_KEY, INLINE_CRITERIA_KEY
from scrubline.sources import files
from scrubline.sources.literals import create_literal_df
from scrubline.sources.tables import SCHEMAS

ACCOUNT_SCHEMA_PREFIX = "iglu:example.shop/account/jsonschema"
BASE_TIME = datetime(2024, 3, 1, tzinfo=UTC)

# Configs that force small inputs through the code paths for increasingly long criteria lists.
LONG_CRITERIA_LIST_CONF = {INLINE_CRITERIA_KEY: "0"}
LARGE_DATA_CONF = {
    **LONG_CRITERIA_LIST_CONF,
    BROADCAST_BYTES_KEY: "0",
    FILTER_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}
STRATEGY_CONFS = {
    "predicate": {},
    "broadcast": LONG_CRITERIA_LIST_CONF,
    "bloom filter": {**LARGE_DATA_CONF, FILTER_BYTES_KEY: "100000"},
    "shuffle": LARGE_DATA_CONF,
}


class SimulatedCrash(Exception):
    """Raised to simulate a node failure or a killed job."""


def event_line(**texts):
    assert texts.keys() <= {field.name for field in FIELDS}
    return "\t".join(texts.get(field.name, "") for field in FIELDS)


def entity(schema, **payload):
    return {"schema": schema, "data": payload}


def wrap_in_envelope(data):
    return json.dumps(
        {"schema": "iglu:example.tracker/contexts/jsonschema/1-0-0", "data": data}
    )


def criterion(data, schema=CRITERIA_SCHEMA):
    return json.dumps({"schema": schema, "data": data})


def pojo_body(field, value):
    return {"fieldName": field, "valueForWhichEventWillBeDeleted": value}


def json_body(field, schema, path, value):
    return {**pojo_body(field, value), "schemaCriterion": schema, "jsonPath": path}


def pojo_criterion(field, value):
    return criterion({"pojo": pojo_body(field, value)})


def json_criterion(field, schema, path, value):
    return criterion({"json": json_body(field, schema, path, value)})


def create_lines_df(spark, texts, run_id="r1"):
    rows = [(line_id, run_id, "part-0", text) for line_id, text in enumerate(texts)]
    return create_literal_df(spark, rows, SCHEMAS["archive_lines"])


def create_criterion_lines_df(spark, texts):
    """Create a backlog where criterion n is submitted for request n, n hours after ``BASE_TIME``."""
    rows = [
        (n, n, BASE_TIME + timedelta(hours=n), text) for n, text in enumerate(texts)
    ]
    return create_literal_df(spark, rows, SCHEMAS["criteria_backlog"])


def create_criteria_df(spark, *texts):
    return valid_criteria(create_criterion_lines_df(spark, texts))


def evaluate(spark, expression, texts):
    """Evaluate a SQL expression with each text as ``raw_line`` and return the results in order."""
    values = dict(
        create_lines_df(spark, texts).selectExpr("line_id", expression).collect()
    )
    return [values[line_id] for line_id in sorted(values)]


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def write_text(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_visible_files(directory):
    """Return the contents of each non-hidden file under a directory, keyed by relative path."""
    paths = (
        path.relative_to(directory)
        for path in Path(directory).rglob("*")
        if path.is_file()
    )
    visible_paths = (
        path for path in paths if not any(part[0] in "._" for part in path.parts)
    )
    return {path: (directory / path).read_bytes() for path in visible_paths}


def read_text(directory):
    contents = read_visible_files(Path(directory)).values()
    return Counter(
        line for content in contents for line in content.decode().split("\n")[:-1]
    )


def read_parquet_values(directory):
    """Return all Parquet values under a directory as one string, including hidden files."""
    paths = (path for path in Path(directory).rglob("*.parquet") if path.is_file())
    return repr(
        [list(pq.ParquetFile(path).read().to_pydict().values()) for path in paths]
    )


def executed_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def plan_nodes(df):
    """Return the nodes of the physical plan, which must have been built with AQE disabled."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return nodes


def shuffled_columns(df):
    """Return the names of all shuffled columns in the plan, ignoring prefilter subqueries."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    main_plan = plan.getvalue().partition("===== Subqueries =====")[0]
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", main_plan)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


@contextmanager
def override_conf(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def assert_no_spills(spark, rows_per_sort):
    """Assert that no task in the block spills with the spill threshold set to ``rows_per_sort``."""
    context = spark.sparkContext._jsc.sc()
    listener = spark._jvm.org.apache.spark.SpillListener()
    threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    context.conf().set(threshold_key, str(rows_per_sort))
    try:
        yield
        context.listenerBus().waitUntilEmpty()
    finally:
        context.conf().remove(threshold_key)
        context.removeSparkListener(listener)
    assert listener.numSpilledStages() == 0, "a task spilled"


def crash_before(target, attribute):
    """Return a patch that makes a function or method raise ``SimulatedCrash`` without running."""
    return patch.object(target, attribute, side_effect=SimulatedCrash)


def crash_after(target, attribute):
    """Return a patch that makes a function or method raise ``SimulatedCrash`` after it completes."""
    original = getattr(target, attribute)

    def call_then_crash(*args, **kwargs):
        original(*args, **kwargs)
        raise SimulatedCrash

    return patch.object(target, attribute, call_then_crash)


def crash_within_folder_rename():
    """Return a patch that crashes partway through a file-by-file rename, as on an object store."""
    original_rename = files.rename

    def rename_partially(spark, source, target):
        for name in files.list_names(spark, source)[:-1]:
            original_rename(spark, f"{source}/{name}", f"{target}/{name}")
        raise SimulatedCrash

    return patch.object(files, "rename", rename_partially)
