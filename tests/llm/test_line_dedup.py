import random
import string
import zlib

import pytest
import xxhash
from pyspark.sql.functions import array, lit, xxhash64

from marketlake.llm.array_shingles import ArrayShingles
from marketlake.llm.line_dedup import (
    LineMatchConfig,
    deduplicate_lines,
    drop_duplicate_lines,
)
from marketlake.llm.queries import deduplicated_lines
from marketlake.llm.shingles import Shingles, permutations
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_words,
    sort_rows,
    connected_components,
    documents,
    generate_text,
    write_corpus,
)
from tests.support import run_cases_concurrently


def shingles(line, size=8):
    return {line[i : i + size] for i in range(max(len(line) - size + 1, 1))}


def reference_dedup(rows, threshold=0.8):
    """Deduplicate lines by computing exact Jaccard similarity for all distinct pairs."""
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    lines = list(
        {
            x
            for _, text in sorted_rows
            for x in (text or "").split("\n")
            if ascii_words(x)
        }
    )
    shingle_sets = list(map(shingles, lines))

    def is_similar(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return (
            overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= threshold
        )

    component_by_line = dict(zip(lines, connected_components(len(lines), is_similar)))
    seen = set()
    results = {}
    for doc_id, text in sorted_rows:
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate((text or "").split("\n")):
            if line in component_by_line and component_by_line[line] in seen:
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
                seen.add(component_by_line.get(line))
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            removed_indices,
        )
    return [results[row] for row in rows]


def apply_random_edits(line, rng, num_edits):
    chars = list(line)
    for _ in range(num_edits):
        chars[rng.randrange(len(chars))] = rng.choice("XYZ🙂")
    return "".join(chars)


def line(seed, num_words):
    return generate_text(seed, num_words, line_words=10**6)


@pytest.mark.parametrize(
    "measure", [Shingles(), ArrayShingles()], ids=["built-in", "arrays"]
)
def test_edge_cases_match_reference(spark, measure):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "one\n \n \nOne"),
        (21, "ab" * 9_000),
        (None, "one\nnew"),
    ]
    deduped_df = deduplicate_lines(
        documents(spark, rows), LineMatchConfig(shingles=measure)
    )
    assert sort_rows(deduped_df.collect()) == sort_rows(reference_dedup(rows))


def test_handles_transitive_matches_large_clusters_and_shared_passages(
    spark, many_partitions
):
    rng, lines = random.Random(5), [line("chain", 60)]
    for _ in range(40):
        lines.append(apply_random_edits(lines[-1], rng, 2))
    lines += [
        apply_random_edits(line("hot", 50), rng, rng.randint(0, 6)) for _ in range(500)
    ]
    lines += [
        f"{line(n, rng.randint(3, 40))} {line('passage', 55)}" for n in range(400)
    ]
    lines += [line(-n, 20) for n in range(100)] + ["Footer."] * 300
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n : n + 3])) for n in range(0, len(lines), 3)]

    # With this many LSH bands no similar pair is missed, so the result must be exact.
    high_recall_config = LineMatchConfig(bands=32, rows=3)
    default_config = LineMatchConfig()
    docs_df = documents(spark, rows)
    expected = reference_dedup(rows)
    futures = run_cases_concurrently(
        lambda config: deduplicate_lines(docs_df, config).collect(),
        [(high_recall_config,), (default_config,)],
    )
    assert sort_rows(futures[high_recall_config,].result()) == sort_rows(expected)

    def get_removed_lines(results):
        return {
            (doc_id, line_index)
            for doc_id, _, removed in results
            for line_index in removed
        }

    actual = get_removed_lines(futures[default_config,].result())
    assert actual <= get_removed_lines(expected) and len(actual) >= 0.99 * len(
        get_removed_lines(expected)
    )


def test_shingle_implementations_agree_and_lsh_has_high_recall(spark):
    rng = random.Random(9)
    originals = [line(n, rng.randint(8, 80)) for n in range(3000)] + [
        "é",
        "ab" * 50,
        "x" * 9,
    ]
    pairs = [(a, apply_random_edits(a, rng, len(a) // 75 + 1)) for a in originals]
    exact_jaccard = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    pairs_df = spark.createDataFrame(pairs, "a_line string, b_line string")
    lines_df = pairs_df.selectExpr("explode(array(a_line, b_line)) AS line")

    def evaluate_measure(measure):
        assert [
            row.similarity for row in measure.with_similarity(pairs_df).collect()
        ] == exact_jaccard
        buckets = dict(measure.with_buckets(lines_df, bands=12, rows=5).collect())
        band_matches = [
            [x == y for x, y in zip(buckets[a], buckets[b])] for a, b in pairs
        ]
        return (
            band_matches,
            measure.with_sketches(lines_df).where("length(line) >= 8").collect(),
        )

    band_matches, sketches = evaluate_measure(Shingles())
    assert evaluate_measure(ArrayShingles()) == (band_matches, sketches)
    borderline_hits = [
        any(bands)
        for bands, similarity in zip(band_matches, exact_jaccard)
        if 0.8 <= similarity < 0.83
    ]
    assert len(borderline_hits) > 500 and sum(borderline_hits) >= 0.99 * len(
        borderline_hits
    )


@pytest.mark.parametrize(
    "measure", [Shingles(), ArrayShingles()], ids=["built-in", "arrays"]
)
def test_lsh_has_high_recall_on_short_lines(spark, measure):
    rng, pairs = random.Random(11), []
    # These lengths give Jaccard similarities from 0.80 to 0.83.
    for prefix_length, full_length in [
        (11, 12),
        (12, 13),
        (15, 17),
        (20, 23),
        (26, 30),
    ] * 1000:
        text = "".join(rng.choices(string.ascii_letters, k=full_length))
        pairs.append((text[:prefix_length], text))
    lines_df = spark.createDataFrame(
        [(text,) for pair in pairs for text in pair], "line string"
    )
    buckets = dict(measure.with_buckets(lines_df, bands=12, rows=5).collect())
    num_matches = sum(bool(set(buckets[a]) & set(buckets[b])) for a, b in pairs)
    assert num_matches >= 0.99 * len(pairs)


def test_lsh_buckets_match_reference_minhash_over_all_shingles(spark):
    def compute_minhash(text):
        digests = (
            zlib.crc32(shingle.encode("utf-32-be")) for shingle in shingles(text)
        )
        hashes = [
            xxhash.xxh64_intdigest(digest.to_bytes(8, "little"), 42)
            for digest in digests
        ]
        return [
            min(((h ^ h << shift ^ mask) + 2**63) % 2**64 for h in hashes) - 2**63
            for shift, mask in permutations(60)
        ]

    rng = random.Random(13)
    texts = [
        "".join(rng.choices("abcdefé字🙂 ", k=size))
        for size in (*range(1, 140), 1000, 9000)
    ]
    signatures_df = spark.createDataFrame(
        [(x, compute_minhash(x)) for x in texts], "line string, m array<long>"
    )
    bands = [
        xxhash64(lit(n), *[signatures_df.m[5 * n + row] for row in range(5)])
        for n in range(12)
    ]
    buckets_df = Shingles().with_buckets(signatures_df.drop("m"), bands=12, rows=5)
    assert dict(buckets_df.collect()) == dict(
        signatures_df.select("line", array(*bands)).collect()
    )


def test_query_uses_no_python_udfs(spark, tmp_path, monkeypatch):
    long_line = line("long", 50)
    rows = [(1, f"{long_line}\nFooter."), (2, f"Footer.\n{long_line}!\nIts own line.")]
    data_dir, plans = write_corpus(tmp_path, rows), []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    # Checkpoints and intermediate writes truncate lineage, so capture their plans too.
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(capture_plan(df)))
    monkeypatch.setattr(df_class, "write", property(lambda df: write(capture_plan(df))))
    actual = capture_plan(deduplicated_lines(spark, data_dir)).collect()
    assert sort_rows(actual) == [(1, rows[0][1], 0, ""), (2, "Its own line.", 2, "0,1")]
    assert len(plans) > 5
    assert not [
        operator
        for operator in ("EvalPython", "InArrow", "InPandas")
        if operator in "".join(plans)
    ]


def test_deduplicates_lines_with_fewer_shingles_than_rows_per_band(spark):
    deduped_df = deduplicate_lines(documents(spark, [(1, "Read more >\nRead more >>")]))
    assert sort_rows(deduped_df.collect()) == [(1, "Read more >", [1])]


def test_similarity_threshold_is_inclusive_and_exact(spark):
    chars = "".join(map(chr, range(0x4E00, 0x4F00)))
    # The first pair shares 80 of 100 shingles; the second shares 79 of 100.
    rows = [(1, chars[:107]), (2, chars[:87]), (3, chars[120:227]), (4, chars[120:206])]
    actual = deduplicate_lines(
        documents(spark, rows), LineMatchConfig(bands=32, rows=3)
    ).collect()
    assert {row.doc_id for row in actual if row.removed_lines} == {2}


def test_drops_documents_with_only_duplicate_lines(spark):
    rows = [(3, "b\n\na"), (2, "a\nc"), (1, "a\nb"), (4, None), (5, "\n")]
    docs_df = documents(spark, rows)
    deduped_df = drop_duplicate_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = deduped_df.where("row = 'mine'").select("doc_id", "text").collect()
    assert sort_rows(actual) == [(1, "a\nb"), (2, "c"), (4, None), (5, "\n")]


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        LineMatchConfig(threshold=0)
