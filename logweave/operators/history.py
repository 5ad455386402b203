"""Every value a key has held, and the state at any point between."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators import changelog
from logweave.operators.windows import ranged_previous
from logweave.staging import staged


def value_history(snapshot: DataFrame, commands: DataFrame) -> DataFrame:
    """Values of a snapshot and of the commands after it: key, value, from_seq and until_seq.

    ``from_seq`` is the write that set the value and ``until_seq`` the next one that replaced or deleted it,
    null while the value is current. Conditional writes count only where they apply. A key's writes are
    paired in ranges cut from the data, so a key that is written all the time is no single task.
    """
    pending = changelog.pending_commands(commands, changelog.last_applied_seq(snapshot))
    applied = changelog.resolve(pending, snapshot).where("_applied").select("key", "seq", "_put", "value")
    writes = staged(snapshot.select("key", "seq", F.lit(True).alias("_put"), "value").unionByName(applied), "applied-writes")
    paired = ranged_previous(writes, ["key"], ["seq"], F.struct("seq", "_put", "value"), "before")
    replaced = paired.where("before._put").select("key", "before.value", F.col("before.seq").alias("from_seq"), F.col("seq").alias("until_seq"))
    last = writes.groupBy("key").agg(F.max(F.struct("seq", "_put", "value")).alias("last")).where("last._put")
    return replaced.unionByName(last.select("key", "last.value", F.col("last.seq").alias("from_seq"), F.lit(None).cast("long").alias("until_seq")))


def state_at(history: DataFrame, seq: int) -> DataFrame:
    """The keys and values (key, value, seq) after all commands up to ``seq``: one filter over the history."""
    current = (F.col("from_seq") <= seq) & (F.col("until_seq").isNull() | (F.col("until_seq") > seq))
    return history.where(current).select("key", "value", F.col("from_seq").alias("seq"))
