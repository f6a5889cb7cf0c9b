"""Tests that operators return the same rows when lost shuffle output is recomputed."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from signtally.llm import queries
from signtally.session import scoped_settings
from tests.support import collect_sorted, sample_dir

MANY_TASKS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class FailingExecutor:
    """Simulate losing an executor that runs the first map task of every subsequent shuffle."""

    def __init__(self, spark: SparkSession) -> None:
        self._context = spark.sparkContext._jsc.sc()
        self._first_shuffle = self._context.newShuffleId()
        self.n_lost = 0

    def die_after(self, df: DataFrame) -> DataFrame:
        """Run the shuffle stages of ``df``, then unregister this executor's map outputs."""
        df._jdf.queryExecution().toRdd().count()
        env = self._context.env()
        statuses = env.mapOutputTracker().shuffleStatuses()
        block_manager = env.blockManager()
        for shuffle_id in range(self._first_shuffle, self._context.newShuffleId()):
            status = statuses.get(shuffle_id)
            if status.isDefined() and (
                n_outputs_before := status.get().numAvailableMapOutputs()
            ):
                status.get().removeMapOutput(0, block_manager.shuffleServerId())
                self.n_lost += n_outputs_before - status.get().numAvailableMapOutputs()
        return df


@pytest.fixture(scope="module")
def spread_dir(spark, tmp_path_factory) -> str:
    """Write the sample documents and embeddings as five files each and return the directory."""
    directory = tmp_path_factory.mktemp("spread")
    for name in ("documents.parquet", "embeddings.parquet"):
        df = spark.read.parquet(f"{sample_dir('sf0.001')}/{name}")
        df.repartition(5).write.parquet(f"{directory}/{name}")
    return str(directory)


@pytest.mark.parametrize(
    "query",
    [
        queries.suffix_array_dedup,
        queries.best_fit_packing,
        queries.jaccard_join,
        queries.exact_dedup,
        queries.exact_top_k,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, spread_dir, monkeypatch, query
):
    with scoped_settings(spark, MANY_TASKS):
        baseline_df = query(spark, spread_dir)
        expected = collect_sorted(baseline_df)
        original_checkpoint = type(baseline_df).checkpoint
        executor = FailingExecutor(spark)
        monkeypatch.setattr(
            type(baseline_df),
            "checkpoint",
            lambda df: original_checkpoint(executor.die_after(df)),
        )

        assert collect_sorted(executor.die_after(query(spark, spread_dir))) == expected
        assert executor.n_lost > 0
