"""Every job over whole tables: one row per document, from the plain and from the odd copy of the tables."""

import hashlib
import re

import pytest

from hearthstat.llm import (contamination, fingerprints, language, packing, personal_data, quality, quality_rules,
                            repeated_passages, token_counts)

PER_DOCUMENT = [language.language_identification, quality_rules.quality_ledger, fingerprints.near_duplicate_components,
                quality.quality_scores, contamination.benchmark_contamination, personal_data.personal_data_spans,
                repeated_passages.passage_removal, token_counts.token_counts]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda j: j.__name__)
def test_one_row_per_document(spark, job, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = job(spark, data_dir)
    assert len(set(got.columns)) == len(got.columns)
    ids = sorted(r.doc_id for r in got.collect())
    assert ids == sorted(r.doc_id for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id").collect())


def test_packed_sequences(spark, odd_dir):
    got = packing.packed_sequences(spark, odd_dir).groupBy("sequence_id").sum("length").collect()
    total = sum(r[1] for r in got)
    assert max(r[1] for r in got) <= 1024 and len(got) <= 1.02 * total / 1024 + 1


def test_span_digest(spark, sf001):
    for r in personal_data.personal_data_spans(spark, sf001).collect():
        base = [s for s in r.spans.split(",") if re.match("email|ip|card|phone", s)]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert r.n_email == sum(s.startswith("email") for s in base)
