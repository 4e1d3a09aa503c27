"""Shared inputs of the jobs: the raw tables of one data folder, the valid
speech table derived from them, the stop-word set and the term stream.

A :class:`Corpus` is cheap to build: it only declares plans. Jobs that want
a stored speech table instead of cleaning the raw feed pass it as
``speeches``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.operators.terms import term_stream
from corpuslens.sources import tables
from corpuslens.sources.speeches import read_speech_table, valid_speeches
from corpuslens.sources.stopwords import stopword_set


class Corpus:
    def __init__(self, spark: SparkSession, data_dir: str | None = None, *,
                 raw: DataFrame | None = None, speeches: DataFrame | None = None,
                 stopword_lines: DataFrame | None = None, members: DataFrame | None = None,
                 event_phases: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._raw = raw
        self._speeches = speeches
        self._stopword_lines = stopword_lines
        self._members = members
        self._event_phases = event_phases

    @cached_property
    def raw(self) -> DataFrame:
        return self._raw if self._raw is not None else tables.read_speeches(self.spark, self.data_dir)

    @cached_property
    def speeches(self) -> DataFrame:
        """Valid, first-delivered speeches with typed, cleaned columns."""
        return self._speeches if self._speeches is not None else valid_speeches(self.raw)

    @cached_property
    def stopword_lines(self) -> DataFrame:
        if self._stopword_lines is not None:
            return self._stopword_lines
        return tables.read_stopword_lines(self.spark, self.data_dir)

    @cached_property
    def stopwords(self) -> DataFrame:
        return stopword_set(self.stopword_lines)

    @cached_property
    def members(self) -> DataFrame:
        return self._members if self._members is not None else tables.read_members(self.spark, self.data_dir)

    @cached_property
    def event_phases(self) -> DataFrame:
        if self._event_phases is not None:
            return self._event_phases
        return tables.read_event_phases(self.spark, self.data_dir)

    def with_speeches(self, speeches: DataFrame) -> Corpus:
        """The same corpus, reduced to some of its valid speeches."""
        return Corpus(self.spark, self.data_dir, raw=self._raw, speeches=speeches, stopword_lines=self._stopword_lines,
                      members=self._members, event_phases=self._event_phases)

    def terms(self, keep=("speech_id",), with_position: bool = False,
              speeches: DataFrame | None = None) -> DataFrame:
        """Term stream of (the given or all) valid speeches."""
        return term_stream(self.speeches if speeches is None else speeches, self.stopwords,
                           keep=keep, with_position=with_position)

    def party_speeches(self) -> DataFrame:
        """Valid speeches with ``party`` = trimmed political party, blank left out."""
        return (self.speeches.withColumn("party", F.trim("political_party"))
                .where(F.col("party").isNotNull() & (F.length("party") > 0)))


def stored_corpus(spark: SparkSession, data_dir: str, speech_table: str) -> Corpus:
    """The corpus of a data folder whose speeches were loaded into ``speech_table``:
    jobs read that table, only its needed years, and don't clean the feed again."""
    return Corpus(spark, data_dir, speeches=read_speech_table(spark, speech_table))
