"""Small helpers that the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from sys import getsizeof
from typing import Generic, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realign.session import checkpoint_dir


T = TypeVar("T")
D = TypeVar("D")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder; the path may be in any store Spark reads."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder name for one run's files in the shared folder of ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth of all ids kept out of training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def kept_by_worker(spark: SparkSession, make: Callable[[D], T], data: D) -> Callable[[], T]:
    """A function for tasks that gives ``make(data)``, made once in each Python worker.

    Tasks that run in the same worker after one another get the same object,
    with whatever it remembers.
    """
    held = spark.sparkContext.broadcast({"data": data})

    def get() -> T:
        own = held.value
        if "made" not in own:
            own["made"] = make(own["data"])
        return own["made"]

    return get


class Recent(Generic[T]):
    """What a worker remembers about words, within a number of bytes.

    Entries are kept in two halves.  When the newer half is full, the older
    one is dropped and the newer takes its place; entries asked for again
    move to the new half, so frequent words stay.
    """

    ENTRY = 100  # bytes of a dictionary's own for each entry

    def __init__(self, limit: int) -> None:
        self.half, self.size = limit // 2, 0
        self.newer: dict[str, T] = {}
        self.older: dict[str, T] = {}

    def look_up(self, words: set[str], find: Callable[[set[str]], dict[str, T]]) -> dict[str, T]:
        """A table with at least the given words; ``find`` gives the values of those not remembered."""
        missing = words.difference(self.newer)
        if not missing:
            return self.newer
        again = {w: self.older[w] for w in missing if w in self.older}
        found = again | find(missing.difference(again))
        size = sum(getsizeof(w) + getsizeof(v) + self.ENTRY for w, v in found.items())
        if self.size + size <= self.half:
            self.newer.update(found)
            self.size += size
            return self.newer
        result = {w: self.newer[w] for w in words if w in self.newer} | found
        self.older, self.newer, self.size = self.newer, (found if size <= self.half else {}), size if size <= self.half else 0
        return result
