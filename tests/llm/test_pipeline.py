"""End-to-end tests covering every pipeline stage. The corpus and email address are synthetic."""

from random import Random

import corpus_pipeline
from logweir.llm import bpe, queries
from tests.builders import make_df
from tests.compare import collect_dicts
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, documents, benchmark_items):
    documents_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, documents), "score", "digest", "matches", "pii"
    )
    documents_df.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return documents_df


def test_pipeline_filters_deduplicates_redacts_and_tokenizes(spark, folder):
    rng = Random(1)
    clean_texts, benchmark_text = [
        generate_text(rng, 150) for _ in range(20)
    ], generate_text(rng, 30)
    clean_texts += [generate_text(rng, 80_000)]
    pii_text = f"{generate_text(rng, 50)} jo [at] example.com"
    near_duplicate = replace_random_words(rng, clean_texts[1], 1)
    contaminated_text = f"{generate_text(rng, 99)} {benchmark_text}"
    dropped_texts = [
        None,
        "",
        "123 ...",
        clean_texts[0],
        near_duplicate,
        contaminated_text,
    ]
    documents = [
        (doc_id, text, "en", "web", None)
        for doc_id, text in enumerate([*clean_texts, pii_text, *dropped_texts])
    ]
    documents[5] = (5, clean_texts[5], None, None, None)
    input_df = write(spark, folder, [*documents, documents[3]], [(1, benchmark_text)])

    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == [*input_df.columns, "token_ids", "n_tokens"]
    ranks = bpe.read_ranks(queries.get_vocabulary_path(queries.ENCODING_RANKS))
    rows = sorted(
        collect_dicts(bpe.decode(result_df, ranks)), key=lambda row: row["doc_id"]
    )
    redacted_text = pii_text.replace("jo [at] example.com", "[EMAIL]")
    assert (
        [row["decoded"] for row in rows]
        == [row["text"] for row in rows]
        == [*clean_texts, redacted_text]
    )
    assert rows[-1]["n_chars"] == len(redacted_text)
    assert {
        row[column] for row in rows for column in ("score", "digest", "matches", "pii")
    } == {"own"}


def test_empty_input_returns_no_rows(spark, folder):
    write(spark, folder, [], [])
    assert corpus_pipeline.run(spark, folder).collect() == []
