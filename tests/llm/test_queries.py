"""Test the predefined queries against pure-Python reference results on ordinary, edge-case and empty tables."""

import html
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from tests.compare import to_multiset, rows
from tests.conftest import side_by_side
from tests.llm import test_language_model, test_simhash
from tests.llm.corpus import collect_by_id
from tests.llm.test_decontamination import plain_words
from tests.llm.test_quality import reference_quality_metrics
from tests.llm.test_tokens import counter_and_library
from tillhouse.llm import queries
from tillhouse.llm.__main__ import main


def table(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def read_texts(data_dir):
    return {
        doc_id: text or ""
        for doc_id, text in table(data_dir, "documents", "doc_id", "text")
    }


def check_toxicity_scores(result_df, data_dir):
    scored_rows = result_df.collect()
    assert to_multiset(*(row[:2] for row in scored_rows)) == to_multiset(
        *((doc_id, crc32(b"%d" % doc_id) % 4 == 2) for doc_id in read_texts(data_dir))
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    labels = dict(table(data_dir, "labels", "doc_id", "toxic"))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored_rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]
    )


def check_url_verdicts(result_df, data_dir):
    def classify_url(url):
        url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (url_match[1].lower(), url_match[2]) if url_match else ("", "")
        matching_rules = [
            (len(domain + prefix), domain + prefix, verdict)
            for verdict, domain, prefix in queries.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]

    expected = (
        (page_id, *classify_url(url))
        for page_id, url in table(data_dir, "pages", "page_id", "url")
    )
    assert rows(result_df, "page_id", "host", "path", "rule", "verdict") == to_multiset(
        *expected
    )


def check_page_texts(result_df, data_dir):
    def extract_article(page_html):
        article_html = "".join(
            re.findall("(?s)<article>(.*)</article>", page_html or "")
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return text, len(text)

    pages = table(data_dir, "pages", "page_id", "url", "html")
    assert rows(result_df) == to_multiset(
        *(
            (page_id, url, *extract_article(page_html))
            for page_id, url, page_html in pages
        )
    )


def check_token_counts(result_df, data_dir):
    _, reference_tokenizer = counter_and_library()
    counts = (
        (doc_id, len(text.encode()), len(reference_tokenizer.encode(text)))
        for doc_id, text in read_texts(data_dir).items()
    )
    assert rows(result_df) == to_multiset(*((*row, row[2] > 4096) for row in counts))


def check_benchmark_overlap(result_df, data_dir):
    ngram_index = defaultdict(set)
    for item_id, text in table(data_dir, "benchmark", "item_id", "text"):
        words = plain_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(str(item_id))

    def compute_overlap(words, ngram_lengths=frozenset(map(len, ngram_index))):
        spans = [
            range(start, start + length)
            for length in ngram_lengths
            for start in range(len(words) - length + 1)
        ]
        ids_by_span = {
            span: ngram_index.get(tuple(words[span.start : span.stop]))
            for span in spans
        }
        matched_positions = {
            position for span, ids in ids_by_span.items() if ids for position in span
        }
        item_ids = sorted(set().union(*filter(None, ids_by_span.values())))
        return (
            len(words),
            len(matched_positions),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            bool(matched_positions),
        )

    expected = (
        (doc_id, *compute_overlap(plain_words(text)))
        for doc_id, text in read_texts(data_dir).items()
    )
    assert rows(result_df.drop("longest_match")) == to_multiset(*expected)


def check_source_mix(result_df, data_dir):
    sizes = {
        doc_id: len(text.encode().split())
        for doc_id, text in read_texts(data_dir).items()
    }
    ids_by_source = defaultdict(list)
    for doc_id, source in table(data_dir, "documents", "doc_id", "source"):
        ids_by_source[source].append(doc_id)
    source_groups = [
        ids_by_source[name]
        for name in sorted(ids_by_source, key=lambda name: (name is None, name))
    ]
    totals = [sum(map(sizes.get, doc_ids)) for doc_ids in source_groups]
    weights = [3, 1, 2] * len(source_groups)
    low, high = 0, 2 * sum(totals)
    for _ in range(100):
        targets = [
            min(2 * total, weight * (low + high) / 2)
            for total, weight in zip(totals, weights)
        ]
        low, high = (
            ((low + high) / 2, high)
            if sum(targets) < 1.5 * sum(totals)
            else (low, (low + high) / 2)
        )

    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert {doc_id: row.size for doc_id, row in rows_by_id.items()} == sizes
    for doc_ids, total, target in zip(source_groups, totals, targets):
        assert all(
            rows_by_id[doc_id][2:4] == (total, pytest.approx(target))
            for doc_id in doc_ids
        )
        assert all(
            rows_by_id[doc_id].taken in (0, sizes[doc_id], 2 * sizes[doc_id])
            for doc_id in doc_ids
        )
        assert (
            abs(sum(rows_by_id[doc_id].taken for doc_id in doc_ids) - target)
            <= max(map(sizes.get, doc_ids)) / 2 + 1e-6
        )


def check_near_duplicates(result_df, data_dir):
    fingerprints = {
        doc_id: test_simhash.reference_fingerprint(text)
        for doc_id, text in read_texts(data_dir).items()
    }
    groups = test_simhash.reference_components(
        fingerprints.values(),
        test_simhash.brute_force_edges(set(fingerprints.values()), 2),
    )
    min_ids = {
        groups[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    assert rows(result_df) == to_multiset(
        *(
            (doc_id, f"{value % 2**64:016x}", min_ids[groups[value]])
            for doc_id, value in fingerprints.items()
        )
    )


def check_quality_verdicts(result_df, data_dir):
    def apply_quality_rules(words, characters, symbols, _, duplicate_lines, repeats):
        base_failed = words < 50 or 2 * repeats > words
        passed = not base_failed and 10 * symbols <= words
        return words, characters, symbols, duplicate_lines, repeats, base_failed, passed

    expected = (
        (doc_id, *apply_quality_rules(*reference_quality_metrics(text)))
        for doc_id, text in read_texts(data_dir).items()
    )
    assert rows(result_df, *result_df.columns[:8]) == to_multiset(*expected)


def check_language_model_scores(result_df, data_dir):
    count_ngrams = test_language_model.count_ngrams
    texts = read_texts(data_dir)
    corpus_counts = count_ngrams(texts.values(), 3)
    reference_score = test_language_model.brute_force
    expected = {
        doc_id: reference_score(text, corpus_counts, count_ngrams([text], 3), 3)[-1]
        for doc_id, text in texts.items()
    }
    assert collect_by_id(result_df, "log_score") == pytest.approx(expected, abs=1e-3)


CHECKS = {
    name.removeprefix("check_"): check
    for name, check in globals().items()
    if name.startswith("check_")
}


@pytest.fixture(scope="module")
def checked_query(request, spark, corpus_dirs):
    def run_and_check(name, tables):
        CHECKS[name](
            getattr(queries, name)(spark, corpus_dirs[tables]), corpus_dirs[tables]
        )

    with side_by_side(request, run_and_check) as result:
        yield result


@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
@pytest.mark.parametrize("name", CHECKS)
def test_query_matches_reference_implementation(checked_query, name, tables):
    checked_query(name=name, tables=tables)


def test_held_out_labels_do_not_leak_into_lexicon(spark, corpus_dirs, tmp_path):
    data_dir = corpus_dirs["ordinary"]
    labels_df = queries.read_table(spark, data_dir, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(queries.is_held_out().cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, data_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    lexicon = queries.train_toxicity_lexicon(spark, data_dir)
    assert (
        lexicon.weights and queries.train_toxicity_lexicon(spark, tmp_path) == lexicon
    )


def test_cli_writes_query_result(spark, corpus_dirs, tmp_path):
    main(
        [
            "quality",
            "--source",
            corpus_dirs["awkward"],
            "--output",
            f"{tmp_path}/result",
        ]
    )
    check_quality_verdicts(
        spark.read.parquet(f"{tmp_path}/result"), corpus_dirs["awkward"]
    )
