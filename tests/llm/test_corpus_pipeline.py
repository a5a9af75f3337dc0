from __future__ import annotations

import os
from collections import Counter
from random import Random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loadswing.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE
from loadswing.sources.files import materialize, list_visible_names, get_shared_folder
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = Random(1)
    clean = [generate_text(rng, rng.randint(100, 600)) for _ in range(150)]
    duplicates = [*clean[:10], *(mutate_text(rng, text, 1) for text in clean[5:25])]
    # The toxic terms and low-quality texts are synthetic.
    toxic = [
        f"{generate_text(rng, 80)} blarg. {generate_text(rng, 60)} snork."
        for _ in range(20)
    ]
    low_quality = [*EDGE_CASE_TEXTS, "buy now " * 50, clean[0].upper()]
    docs = with_conflicting_columns(
        make_documents(
            spark, clean + duplicates + toxic + low_quality, ["a", "b", "c", None]
        )
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = make_df(
        spark, [(n, int(n >= 180)) for n in range(0, 200, 2)], LABEL_SCHEMA
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    stage_counts, columns = [], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == columns
        stage_counts.append(Counter(row.doc_id for row in docs.collect()))
    assert stage_counts[:3] == [Counter(range(size)) for size in (200, 180, 150)]
    assert set(stage_counts[3]) < set(stage_counts[2]) and set(
        stage_counts[3].values()
    ) == {1, 2}

    existing_dirs = set(list_visible_names(spark, get_shared_folder(spark)))
    first_chunks = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0").collect()
    )
    assert Counter(row.doc_id for row in first_chunks) == stage_counts[3]
    new_dirs = set(list_visible_names(spark, get_shared_folder(spark))) - existing_dirs
    assert [name.split("-")[1] for name in new_dirs if "loadswing" in name] == [
        "best_fit_packing"
    ]


def test_sequences_decode_to_source_mix_with_duplicate_and_null_ids(spark, tmp_path):
    texts = [generate_text(Random(n), 120) for n in range(40)]
    docs = make_documents(spark, texts).withColumn(
        "doc_id", F.expr("nullif(doc_id div 2, 3)")
    )
    docs.union(docs.filter("doc_id < 9")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, [], LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    sequences = corpus_pipeline.write_training_data(
        spark, str(tmp_path), str(tmp_path / "sequences")
    )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    decoded = Counter()
    for row in sequences.collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        for doc_id, token_ids in zip(row.doc_ids, chunks):
            assert token_ids[-1] == EOS_TOKEN_ID
            decoded[doc_id, tokenizer.decode(token_ids[:-1].tolist())] += 1
    mixed_docs = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert decoded == Counter(mixed_docs.select("doc_id", "text").collect())
    assert {text for _, text in decoded} == set(texts)


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
