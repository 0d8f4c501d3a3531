import random

import corpus_pipeline
from legwork.runtime.scratch import materialize
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import collect_rows


def run_stages(spark, input_df, data_dir) -> list:
    results = [input_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(data_dir))))
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    langs = ["aa", "bb"]
    clean_rows = [
        (
            n,
            generate_text(n, 2000, langs[n % 2]),
            langs[n % 2],
            "rare" if n % 5 == 0 else "web",
        )
        for n in range(200)
    ]
    bad_rows = [
        (500, "12 34 !!"),
        (501, clean_rows[0][1].replace(" ", "\n")),
        (502, clean_rows[1][1] + " and more"),
    ]
    spark.createDataFrame(
        [(n, 1) for n in range(60)], "doc_id long, quality int"
    ).write.parquet(str(tmp_path / "labels.parquet"))
    *stage_dfs, packed_df = run_stages(
        spark, documents(spark, clean_rows + bad_rows + make_edge_case_rows()), tmp_path
    )
    stage_rows = [collect_rows(df) for df in stage_dfs]
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs)
    assert all(
        set(after) <= set(before) for before, after in zip(stage_rows, stage_rows[1:])
    )
    dropped_ids = [
        {row[0] for row in set(before) - set(after)}
        for before, after in zip(stage_rows, stage_rows[1:])
    ]
    assert dropped_ids[:3] == [{500, 9000, 9001, 9002, None}, {501, None}, {502}]
    assert len(set(stage_rows[2])) == len(stage_rows[2]) and len(
        set(stage_rows[4])
    ) == len(stage_rows[4])
    rare_count, web_count = (
        sum(row[3] == source for row in stage_rows[4]) for source in ("rare", "web")
    )
    assert rare_count > 35 and web_count < 130
    assert packed_df.filter("start = 0").count() == len(stage_rows[4])


def test_every_stage_handles_empty_input(spark, tiny_dir):
    assert [
        result.count() for result in run_stages(spark, documents(spark, []), tiny_dir)
    ] == [0] * 6


def test_pipeline_packs_whole_documents(spark, tiny_dir):
    totals_df = (
        corpus_pipeline.run(spark, tiny_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
    )
    assert totals_df.count() > 50 and all(
        total == packed for _, total, packed in collect_rows(totals_df)
    )


def test_identifies_and_mixes_100_languages(spark, tmp_path):
    def make_text(doc_id: int) -> str:
        """Generate text in one of 100 synthetic languages, each with its own six Hangul characters."""
        rng = random.Random(doc_id)
        letters = [chr(0xAC00 + 6 * (doc_id % 100) + offset) for offset in range(6)]
        return " ".join("".join(rng.choices(letters, k=2)) for _ in range(80))

    labels_df = spark.range(1200).selectExpr("id AS doc_id", "1 AS quality")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    input_df = documents(
        spark,
        [
            (doc_id, make_text(doc_id), f"lang {doc_id % 100}", "web")
            for doc_id in range(1200)
        ],
    )
    *_, mixed_df, packed_df = run_stages(spark, input_df, tmp_path)
    assert (
        mixed_df.select("lang").distinct().count() == 100
        and packed_df.count() == mixed_df.count() > 1150
    )
