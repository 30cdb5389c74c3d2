"""End-to-end tests for chained CLI commands. The toxic text and the credential are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import encode_with_reference, generate_text
from tests.support import create_arrow_table
from tickermood.llm.cli import main
from tickermood.llm.tokenizing import vocabulary_path

DOCUMENT_SCHEMA = "doc_id long, text string"


@pytest.fixture
def put(tmp_path):
    """Return a function that adds a Parquet file of rows to a directory."""

    def write_parquet(
        dir_name: str, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
    ) -> None:
        (tmp_path / dir_name).mkdir(exist_ok=True)
        pq.write_table(
            create_arrow_table(rows, schema),
            tmp_path / dir_name / f"from-{rows[0][0]}.parquet",
        )

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command on a source directory and collects the selected output columns."""

    def run_command(
        command: str, source: str, output: str, *columns: str, **options
    ) -> list[tuple]:
        options |= {"source": tmp_path / source, "output": tmp_path / output}
        main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return (
            sorted(
                spark.read.parquet(str(tmp_path / output)).select(*columns).collect()
            )
            if columns
            else []
        )

    return run_command


def test_cleaning_commands(put, run, tmp_path):
    base_text = generate_text(1, 100)
    secret_text = "token: made-up-value\nLicensed under MIT."
    put(
        "raw",
        [
            (1, base_text),
            (2, f"{base_text} postscript"),
            (3, secret_text),
            (4, "what a stupid idiot"),
        ],
    )
    put("labels", [(4, 1)], "doc_id long, toxic int")
    run("train-toxicity", "raw", "model", labels=tmp_path / "labels")
    assert run("drop-toxic", "raw", "civil", "doc_id", model=tmp_path / "model") == [
        (1,),
        (2,),
        (3,),
    ]
    assert run("remove-repeats", "civil", "cut", "kept") == [
        (b"",),
        (b" postscript",),
        (secret_text.encode(),),
    ]
    assert run("drop-near-copies", "civil", "single", "doc_id") == [(1,), (3,)]
    assert run("scan-licenses", "single", "licenses", "doc_id", "licenses") == [
        (1, []),
        (3, ["MIT"]),
    ]
    assert run("scan-secrets", "single", "secrets", "doc_id", "findings.kind") == [
        (1, []),
        (3, ["assign"]),
    ]
    assert run("redact-secrets", "single", "safe", "doc_id", "text", mask="*")[1] == (
        3,
        "*\nLicensed under MIT.",
    )
    with pytest.raises(FileExistsError):
        run("redact-secrets", "raw", "safe")


def test_deduplication_state_persists_between_runs(put, run, tmp_path):
    put("raw", [(1, "a"), (2, "a"), (3, "b")])
    assert run("drop-copies", "raw", "first", "doc_id", state=tmp_path / "state") == [
        (2,),
        (3,),
    ]
    put("raw", [(4, "b"), (5, "c")])
    assert run("drop-copies", "raw", "second", "doc_id", state=tmp_path / "state") == [
        (2,),
        (4,),
        (5,),
    ]


def test_tokenization_commands(put, run):
    ranks_path = vocabulary_path("byte_bpe_50k.tiktoken")
    tokenizer_path = vocabulary_path("byte_bpe_50k.json")
    ids = encode_with_reference("byte_bpe_50k.json", "two words", 7)
    put("raw", [(1, "two words")])
    assert run("encode", "raw", "ids", "ids", ranks=ranks_path) == [(ids[:-4],)]
    assert run("decode", "ids", "bytes", "data", ranks=ranks_path) == [(b"two words",)]
    run("write-tokens", "raw", "coded", tokenizer=tokenizer_path, end_id=7)
    assert run("read-tokens", "coded", "expanded", "ids") == [(ids,)]
    assert run(
        "pack", "raw", "packed", "ids", tokenizer=tokenizer_path, end_id=7, tokens=4
    ) == [(ids + ids[-4:],)]


def test_search_command(put, run, tmp_path):
    put(
        "vectors",
        [(1, [1.0]), (2, [2.0]), (3, [4.0])],
        "vec_id long, embedding array<float>",
    )
    actual = run(
        "search",
        "vectors",
        "near",
        "query_id",
        "vec_id",
        queries=tmp_path / "vectors",
        nearest=1,
    )
    assert actual == [(1, 2), (2, 1), (3, 2)]
