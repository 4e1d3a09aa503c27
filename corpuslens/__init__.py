"""corpuslens: Spark jobs for dated, attributed speech corpora.

Keywords per speaker, party and year; pair similarity of vocabularies;
topics; clusters; shares of gender and offices; validated loading and
streaming ingest of the speech feed. See the README for the job list.
"""

__version__ = "0.1.0"
