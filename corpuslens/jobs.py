"""Entry points of the jobs.

Each takes a session and the speeches to work on, and returns the job's result
as a DataFrame. The speeches are a folder holding the ``speeches``, ``members``,
``stopword_lines`` and ``event_phases`` Parquet tables, or a
:class:`~corpuslens.plans.corpus.Corpus`, for example one over the table that
``speeches_load`` stored, which saves cleaning the feed again. Named options, such as ``k``,
``event_name`` or ``path``, are those of the job's plan function.

Jobs that write tables write them to ``path``, by default to a new folder under the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from corpuslens.plans import (activity, attribution, careers, change_points, clusters, keywords, passages, phrases, similarity,
                              sketch_store, sketches, store, text_jobs, topics, validation, weights, word_use)
from corpuslens.plans.corpus import Corpus


def _job(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    @wraps(plan)
    def run(spark: SparkSession, data: str | Corpus, **options) -> DataFrame:
        return plan(data if isinstance(data, Corpus) else Corpus(spark, data), **options)
    return run


# Loading and validation
speeches_load = _job(validation.load_speech_table)
speech_quarantine = _job(validation.write_quarantine)
stopword_set = _job(text_jobs.stopwords)
role_lists = _job(validation.role_lists)
speaker_resolution = _job(validation.speaker_resolution)
unmatched_speakers = _job(validation.unmatched_speakers)
late_speech_arrivals = _job(validation.late_speech_arrivals)
missing_speakers = _job(attribution.missing_speakers)

# Text products
speech_terms = _job(text_jobs.speech_terms)
speech_term_counts = _job(text_jobs.speech_term_counts)
accent_free_speeches = _job(text_jobs.accent_free_speeches)
special_char_cleanup = _job(text_jobs.special_char_cleanup)
term_display_forms = _job(text_jobs.term_display_forms)
member_documents = _job(text_jobs.member_documents)
speech_text_lines = _job(text_jobs.speech_text_lines)
corpus_vocabulary = _job(text_jobs.corpus_vocabulary)
speech_count_vectors = _job(text_jobs.speech_count_vectors)
yearly_document_frequency = _job(text_jobs.yearly_document_frequency)
stemmed_term_counts = _job(text_jobs.stemmed_term_counts)

# Keywords
member_keywords = _job(store.stored_member_keywords)
stemmed_member_keywords = _job(keywords.stemmed_member_keywords)
party_keywords = _job(store.stored_party_keywords)
chamber_keywords = _job(keywords.chamber_keywords)
keyword_evolution = _job(keywords.keyword_evolution)
partisan_phrases = _job(phrases.partisan_phrases)
rising_terms = _job(keywords.rising_terms)
crisis_deviation = _job(keywords.crisis_deviation)
member_crisis_shift = _job(keywords.member_crisis_shift)
party_crisis_shift = _job(keywords.party_crisis_shift)
chamber_crisis_shift = _job(keywords.chamber_crisis_shift)

# Passages and word use
keywords_in_context = _job(passages.keywords_in_context)
shared_passages = _job(passages.shared_passages)
word_context_shift = _job(word_use.word_context_shift)
party_polarization = _job(word_use.party_polarization)
word_spread = _job(word_use.word_spread)
term_factors = _job(word_use.term_factors)
language_change_points = _job(change_points.language_change_points)

# Weights
member_term_tfidf = _job(weights.member_term_tfidf)
member_top_tfidf_terms = _job(weights.member_top_tfidf_terms)
hashed_term_features = _job(weights.hashed_term_features)

# Shares and activity
yearly_activity = _job(activity.yearly_activity)
gender_share_by_year = _job(activity.gender_share_by_year)
role_share_by_gender = _job(activity.role_share_by_gender)
office_holders_by_year = _job(activity.office_holders_by_year)
party_speech_share = _job(activity.party_speech_share)
gender_speech_share = _job(activity.gender_speech_share)
speaker_activity = _job(activity.speaker_activity)
role_spells = _job(careers.role_spells)
speeches_in_office = _job(careers.speeches_in_office)
party_switchers = _job(activity.party_switchers)
region_activity = _job(activity.region_activity)

# Similarity
similar_member_pairs = _job(similarity.similar_member_pairs)
member_pair_cosines = _job(similarity.member_pair_cosines)
approx_similar_member_pairs = _job(similarity.approx_similar_member_pairs)
hashed_similar_member_pairs = _job(similarity.hashed_similar_member_pairs)
similar_party_pairs = _job(similarity.similar_party_pairs)
threshold_party_pairs = _job(similarity.threshold_party_pairs)
member_nearest_neighbors = _job(similarity.member_nearest_neighbors)
yearly_similar_member_pairs = _job(similarity.yearly_similar_member_pairs)
member_language_groups = _job(similarity.member_language_groups)
party_cohesion = _job(similarity.party_cohesion)

# Topics
corpus_topics = _job(topics.corpus_topics)
yearly_topics = _job(topics.yearly_topics)
topic_evolution = _job(topics.topic_evolution)
speech_topic_mix = _job(topics.speech_topics)
member_topic_profile = _job(topics.member_topic_profile)
topic_prevalence_by_year = _job(topics.topic_prevalence_by_year)
topic_count_sweep = _job(topics.topic_count_sweep)

# Clusters
member_keyword_clusters = _job(clusters.member_keyword_clusters)
party_keyword_clusters = _job(clusters.party_keyword_clusters)
stemmed_member_clusters = _job(clusters.stemmed_member_clusters)
word2vec_member_clusters = _job(clusters.word2vec_member_clusters)
cluster_sizes = _job(clusters.cluster_sizes)
keyword_embeddings = _job(clusters.keyword_embeddings)
kmeans_k_sweep = _job(clusters.kmeans_k_sweep)
member_tfidf_clusters = _job(clusters.member_tfidf_clusters)
speech_clusters = _job(clusters.speech_clusters)
cluster_participation = _job(clusters.cluster_participation)
party_vocabulary_silhouette = _job(clusters.party_vocabulary_silhouette)

# Keyword store
keyword_text_export = _job(store.keyword_text_export)
keyword_lookup = _job(store.latest_keywords)

# Sketches and samples
approx_distinct_terms_by_year = _job(sketches.approx_distinct_terms_by_year)
approx_speech_length_quantiles = _job(sketches.approx_speech_length_quantiles)
heavy_hitter_terms = _job(sketches.heavy_hitter_terms)
phase_vocabulary = _job(sketch_store.phase_vocabulary)
speech_sample = _job(sketches.speech_sample)
approx_party_term_share = _job(sketches.approx_party_term_share)
