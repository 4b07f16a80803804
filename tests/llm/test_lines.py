"""Test line deduplication against a brute-force pairwise reference implementation."""

import random
import re
from os.path import commonprefix

import pytest

from skytally.llm.lines import dedup_lines
from skytally.llm.queries import line_dedup
from skytally.session import materialize, overridden
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    kept_its_clashes,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    prefix_len = len(commonprefix([a, b]))
    return a[prefix_len + (len(a) >= len(b)) :] == b[prefix_len + (len(b) >= len(a)) :]


def brute_force_deduplicate_lines(texts, min_near_chars):
    seen_lines, seen_words, results = [], [], []
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            char_matches = (
                min(len(line), len(other)) >= min_near_chars
                and within_one_edit(line, other)
                for other in seen_lines
            )
            words = split_words(line)
            word_matches = (
                min(len(words), len(other)) >= 8 and within_one_edit(words, other)
                for other in seen_words
            )
            if not words or not (
                line in seen_lines or any(char_matches) or any(word_matches)
            ):
                retained_lines.append(line)
            if words:
                seen_lines.append(line)
                seen_words.append(words)
        results.append(None if text is None else "\n".join(retained_lines))
    return results


def inject_typo(rng, line, position=None):
    """Simulate a typo by randomly inserting, deleting or substituting one character."""
    position = rng.randrange(len(line) + 1) if position is None else position
    n_inserted, n_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
    return (
        line[:position]
        + n_inserted * rng.choice("aé😀 ")
        + line[position + n_deleted :]
    )


@pytest.mark.parametrize("min_near_chars", [16, 1])
def test_matches_brute_force(spark, min_near_chars):
    rng, lines = random.Random(4), [
        "a" * 300,
        "a" * 301,
        "a" * 303,
        "ab" * 200,
        "ba" * 200,
        "",
        " ",
    ]
    for length in [*range(1, 140), 255, 256, 257, 511, 512, 513, 640, 1024, 5000]:
        line = generate_text(rng, length)[:length]
        lines += [
            line,
            inject_typo(rng, line),
            inject_typo(rng, inject_typo(rng, line)),
            rng.choice([line, ""]),
        ]
    for position in range(129):
        line = generate_text(rng, 128)[:128]
        lines += [line, inject_typo(rng, line, position)]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)),
    ]
    rows = (
        dedup_lines(
            make_documents(spark, enumerate(texts)), min_near_chars=min_near_chars
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == brute_force_deduplicate_lines(
        texts, min_near_chars
    )
    assert sum(row.n_near for row in rows) > 200


def test_removes_lines_within_one_word_edit(spark):
    rng, lines = random.Random(24), []
    for length in [*range(6, 70), 79, 127, 128, 129, 600]:
        words = split_words(generate_text(rng, length))
        lines.append(" ".join(words))
        # Synthetic variants: insert, delete or substitute one word, or substitute two words.
        for inserted_words, n_deleted in [
            (["added"], 0),
            ([], 1),
            (["é😀é😀"], 1),
            (["two", "others"], 2),
        ]:
            position = rng.choice(
                [0, len(words) - n_deleted, rng.randrange(len(words) - 1)]
            )
            lines.append(
                rng.choice([" ", " ", "\t", "  "]).join(
                    words[:position] + inserted_words + words[position + n_deleted :]
                )
            )
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    rows = (
        dedup_lines(make_documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.text for row in rows] == brute_force_deduplicate_lines(texts, 16)
    assert sum(row.n_near for row in rows) > 100


def test_handles_long_lines_and_many_near_duplicates(spark):
    long_line = generate_text(random.Random(5), 150_000)
    near_duplicates = [
        (n, f"Posted in the forum by member {chr(0x4E00 + n)} today")
        for n in range(3, 3000)
    ]
    docs = make_documents(
        spark,
        [
            (1, long_line),
            (2, f"{long_line[:500_000]}#{long_line[500_000:]}\nown"),
            *near_duplicates,
        ],
    )
    non_empty_rows = (
        dedup_lines(docs).filter("text != ''").select("doc_id", "text").collect()
    )
    assert dict(non_empty_rows) == {1: long_line, 2: "own", 3: near_duplicates[0][1]}


def test_exact_deduplication_with_null_and_duplicate_ids(spark):
    base_line = "a line that is long enough"
    rows = [
        (None, "shared\nlast"),
        (2, f"shared\n\n{base_line}\nshared"),
        (2, f"shared\n\n{base_line}\nshared"),
        (3, f"{base_line}!"),
    ]
    rows += [(4, "tie\nleft"), (4, "tie\nright")]
    actual = (
        dedup_lines(
            with_conflicting_columns(make_documents(spark, rows), "n_lines"),
            max_edits=0,
        )
        .orderBy("doc_id")
        .collect()
    )
    assert all(map(kept_its_clashes, actual))
    assert [(row.text, row.n_lines, row.removed_lines) for row in actual[:4]] == [
        ("last", 2, [0]),
        (f"shared\n\n{base_line}", 3, [3]),
        (f"shared\n\n{base_line}", 3, [3]),
        (f"{base_line}!", 1, []),
    ]
    assert sorted(row.removed_lines for row in actual[4:]) == [[], [0]]


def test_key_generation_uses_codegen_within_jit_limit(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        df.explain("codegen")
        return materialize(df)

    monkeypatch.setattr("skytally.llm.lines.materialize", explain_and_materialize)
    line = generate_text(random.Random(6), 40)
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = (
            dedup_lines(
                make_documents(spark, enumerate([line, f"{line}!", f"added {line}"]))
            )
            .orderBy("doc_id")
            .collect()
        )
    assert [row.text for row in rows] == [line, "", ""]
    plans = capsys.readouterr().out
    assert plans.count("lambdafunction(xxhash64") == 0
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plans))) < 8000


def test_empty_table(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, tiny_dir):
    texts = [
        row.text
        for row in spark.read.parquet(f"{tiny_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ]
    assert [
        row.text for row in line_dedup(spark, tiny_dir).orderBy("doc_id").collect()
    ] == brute_force_deduplicate_lines(texts, 16)
