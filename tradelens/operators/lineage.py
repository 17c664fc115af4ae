"""Materialising an intermediate table once, in the shared checkpoint folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tradelens.sources.paths import shared_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's checkpoint folder, computing it once.

    Writing a checkpoint runs its own job, so ``df`` is persisted while the
    checkpoint is taken; later uses read the checkpoint files, and a lost
    executor cannot make them see different rows.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        # Only when the session names no checkpoint folder: use the shared root of the outputs.
        sc.setCheckpointDir(f"{shared_root(df.sparkSession)}/tradelens/checkpoints")
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
