"""Tests that training sequences reflect every pipeline stage and keep clean documents intact."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from reelrank.llm import jobs
from reelrank.llm.bpe import decode_ids
from reelrank.llm.vocabulary import load_vocabulary
from tests.llm.helpers import random_text, table

DOCUMENT_SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, toxicity string"


def run(spark, folder, documents: list[tuple], labels: list[tuple]) -> dict[int, str]:
    """Run the pipeline and return the decoded text of each packed document, keyed by ID."""
    table(spark, DOCUMENT_SCHEMA, documents).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    tokens_by_doc = defaultdict(list)
    for chunk in corpus_pipeline.run(spark, str(folder)).orderBy("start").collect():
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert all(
        tokens.pop() == jobs.END_OF_DOCUMENT for tokens in tokens_by_doc.values()
    )
    token_lists = pa.array(list(tokens_by_doc.values()), pa.list_(pa.int32()))
    decoded = decode_ids(token_lists, load_vocabulary(jobs.PACKING_VOCABULARY))
    return dict(zip(tokens_by_doc, decoded.cast(pa.string()).to_pylist()))


def test_removes_injected_bad_content_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {n: random_text(rng, 80) for n in range(200)}
    # The insults and the password are made up for the test.
    toxic = {
        n: f"{random_text(rng, 80)} zorgish plufty zorgish" for n in range(200, 250)
    }
    texts = clean | toxic | {n: f"Accept all cookies\n{clean[n]}" for n in range(30)}
    texts |= {
        300: clean[40],
        301: f"{clean[41]} more",
        302: "Accept all cookies",
        303: None,
        304: "",
    }
    texts[50] += " password=madeup1234 end"
    exact_dup, near_dup = (
        "\n".join(random_text(rng, 20) for _ in range(15)) for _ in range(2)
    )
    for site in range(20):
        texts[400 + site] = f"{exact_dup}\nAccept all cookies"
        edited = (
            near_dup.replace(rng.choice(near_dup.split()), "edited", 1)
            if site
            else near_dup
        )
        texts[420 + site] = f"{edited}\nAccept all cookies"
    documents = [
        (n, text, f"site {n % 20}" if n % 50 else None) for n, text in texts.items()
    ]
    labels = [(n, int(n in toxic)) for n in range(250)]
    expected = clean | {
        50: f"{clean[50]} [SECRET] end",
        303: "",
        304: "",
        400: exact_dup,
        420: near_dup,
    }
    assert run(spark, tmp_path, [*documents, documents[60]], labels) == expected


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases(spark, tmp_path, name, for_this_name):
    long_text = "\n".join([random_text(random.Random(2), 1000)] * 1000)
    texts = [
        (1, long_text),
        (2, None),
        (3, ""),
        (None, "no id"),
        (5, "twice"),
        (5, "twice"),
    ]
    docs = table(
        spark, DOCUMENT_SCHEMA, [(*row, None, None, None, "clash") for row in texts]
    )

    def check_stage(stage: str) -> None:
        folder = f"{tmp_path}/{stage}"
        docs.write.parquet(f"{folder}/documents.parquet")
        table(spark, "doc_id long, toxic int", [(5, 0)]).write.parquet(
            f"{folder}/labels.parquet"
        )
        result = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
        expected = set(texts) if stage == "jaccard_join" else texts
        if stage == "packing":
            chunks = result.collect()
            first_chunks = [chunk for chunk in chunks if chunk.start == 0]
            assert Counter(chunk.doc_id for chunk in first_chunks) == Counter(
                row[0] for row in expected
            )
            n_packed = sum(len(chunk.ids) // 4 for chunk in chunks)
            assert (
                n_packed == sum(chunk.doc_tokens for chunk in first_chunks) > 1_500_000
            )
        else:
            rows = [
                (n, text, None, None, None if text is None else len(text))
                for n, text in expected
            ]
            assert Counter(map(tuple, result.collect())) == Counter(rows)

    for_this_name(check_stage)


def test_no_documents(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == {}
