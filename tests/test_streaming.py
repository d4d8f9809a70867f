"""Streaming ingest: restartable, no loss, no duplicates across batches."""

from __future__ import annotations

import uuid

from turfline.plans import tables
from turfline.streaming.ingest import ingest_game_logs


def test_ingest_resumes_without_loss_or_duplicates(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    raw = spark.read.parquet(f"{root}/qb_game_logs.parquet")
    run = f"{scratch}/stream_{uuid.uuid4().hex[:8]}"
    landing, target, checkpoint = f"{run}/landing", f"{run}/table", f"{run}/checkpoint"
    # Two arrivals: the second repeats part of the first, so cross-batch
    # duplicates must be dropped.
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{landing}/part1")
    ingest_game_logs(spark, f"{landing}/*", target, checkpoint)
    second.unionByName(first.limit(50)).write.parquet(f"{landing}/part2")
    # A restart from the same checkpoint picks up only the new files.
    out = ingest_game_logs(spark, f"{landing}/*", target, checkpoint)
    expected = tables.cleaned_qb_games(spark, root)
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    # Running again with nothing new changes nothing.
    assert ingest_game_logs(spark, f"{landing}/*", target, checkpoint).count() == out.count()
