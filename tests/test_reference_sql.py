"""Every job with reference SQL returns the same rows as DuckDB running it,
on the smallest tables and on the copy with nulls, repeats and odd keys."""

import pytest

from oracle import assert_same
from weftgraph.ml import classifier
from weftgraph.plans import  telemetry, telemetry_sql
from weftgraph.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_event_time_chain_matches_reference_sql(spark, data_dir, folder):
    tables = data_dir(folder)
    chain = telemetry.event_time_chain(read_table(spark, tables, "error_logs"))
    assert_same(chain, tables, telemetry_sql.EVENT_TIME_CHAIN)


def test_split_is_about_one_fifth(spark, data_dir):
    sides = classifier.train_test_split(spark, data_dir("sf0.01")).groupBy("side").count().collect()
    counts = {r["side"]: r["count"] for r in sides}
    share = counts["test"] / (counts["test"] + counts["train"])
    assert 0.15 < share < 0.25
