from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import get_physical_plan, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tillstream.llm import decontamination
from tillstream.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tillstream.session import create_literal_df

# A synthetic benchmark question.
QUESTION = "Which river runs through the old town of Quillford, and where does it end?"


def make_benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def reference_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple[int, set[int], list[str]]:
    def tokenize(value: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (value or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        size = min(ngram_size, len(item_words := tokenize(item_text)))
        ngrams = {
            tuple(item_words[pos : pos + size])
            for pos in range(len(item_words) - size + 1)
        } - {()}
        for pos in range(len(words)):
            if tuple(words[pos : pos + size]) in ngrams:
                hit_positions.update(range(pos, pos + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), hit_positions, sorted(matched_ids)


@pytest.mark.parametrize("broadcast_text_bytes", [1 << 20, 150])
def test_contamination_matches_sliding_window_reference(spark, broadcast_text_bytes):
    rng = random.Random(0)

    def generate_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "b", "É", "é", "7"]) + rng.choice(" ,_\n-")
            for _ in range(num_words)
        )

    items = [(item_id, generate_text(rng.randint(3, 12))) for item_id in range(20)]
    items += [items[0], (None, "two words"), (30, None), (31, "...")]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng.randint(0, 60)) for _ in range(200))]
    results = collect_by_id(
        find_contamination(
            make_documents(spark, texts),
            make_benchmark(spark, items),
            5,
            broadcast_text_bytes,
        )
    )
    for doc_id, text in enumerate(texts):
        row, (n_words, hit_positions, matched_ids) = results[
            doc_id
        ], reference_contamination(text, items, 5)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            matched_ids,
        )
        assert [span["start"] for span in row["spans"]] == sorted(
            pos for pos in hit_positions if pos - 1 not in hit_positions
        )
        assert [span["end"] for span in row["spans"]] == sorted(
            pos + 1 for pos in hit_positions if pos + 1 not in hit_positions
        )
    assert 20 < sum(row["n_hit"] > 0 for row in results.values()) < 190


def test_hash_collisions_are_not_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda ids, width: np.zeros(len(ids) - width + 1, np.uint64),
    )
    index = decontamination._BenchmarkIndex(
        pa.table({"item_id": ["1", "2"], "text": ["a b c", "c b a"]}), 3
    )
    spans_type = pa.list_(pa.struct({"start": "int64", "end": "int64"}))
    previous_matches = pa.nulls(2, pa.struct({"spans": spans_type, "item_ids": "null"}))
    assert index.scan(pa.array(["a c b", "c c b a"]), previous_matches).field(
        "item_ids"
    ).to_pylist() == [[], ["2"]]


def test_removes_contaminated_documents_or_spans(spark):
    nine_words = " ".join(QUESTION.split()[:9])
    long_text = random_text(0, 800_000)
    remaining_words = QUESTION.removeprefix(nine_words)
    texts = [
        f"Before. {QUESTION.upper()} After.",
        nine_words,
        remaining_words,
        None,
        f"{long_text} {QUESTION}",
    ]
    input_df = with_conflicting_columns(
        make_documents(spark, texts, 1), "found", "spans"
    )
    benchmark_df = make_benchmark(spark, [(1, QUESTION)])
    filtered_df = drop_contaminated(input_df.union(input_df), benchmark_df)
    redacted_df = remove_contaminated_spans(input_df, benchmark_df)
    assert filtered_df.dtypes == redacted_df.dtypes == input_df.dtypes
    assert rows_of(filtered_df.select("doc_id", "spans")) == {
        (1, "mine"): 2,
        (2, "mine"): 2,
        (3, "mine"): 2,
    }
    redacted_rows = collect_by_id(redacted_df.select("doc_id", "text"))
    assert [redacted_rows[doc_id]["text"] for doc_id in range(5)] == [
        "Before. \n? After.",
        *texts[1:4],
        f"{long_text} \n?",
    ]


def test_handles_empty_inputs_and_avoids_shuffle(spark):
    input_df = spark.range(3).selectExpr(
        "id AS doc_id", "'some words' AS text", "'mine' AS n_hit"
    )
    result_df = find_contamination(input_df, make_benchmark(spark, []))
    assert rows_of(result_df.select("n_words", "n_hit")) == {(2, 0): 3}
    assert "Exchange" not in get_physical_plan(result_df)
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, QUESTION)])
        ).collect()
        == []
    )
