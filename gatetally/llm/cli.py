"""Corpus preparation CLI: ``python -m gatetally.llm <command> <input> <output>``.

Each command reads a Parquet table and writes a new one. All commands except ``pack`` preserve the input
columns, so they can be chained.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gatetally.llm.exact_copies import drop_copies
from gatetally.llm.fingerprints import with_signatures
from gatetally.llm.labels import join_labels
from gatetally.llm.mixing import TemperatureConfig, mix_documents
from gatetally.llm.near_copies import drop_near_copies
from gatetally.llm.packing import assemble_sequences, pack_documents
from gatetally.llm.personal_data import redact_documents
from gatetally.llm.plans import THRESHOLD
from gatetally.llm.quality import fit_quality
from gatetally.llm.repeats import drop_repeats
from gatetally.llm.tokens import Vocabulary
from gatetally.llm.toxicity import fit_toxicity
from gatetally.llm.url_filter import ALLOW, BLOCK, UrlModel, judge_urls
from gatetally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    options.action(spark.read.parquet(options.input), options).write.parquet(
        options.output
    )


def _load_examples(
    documents: DataFrame, options: argparse.Namespace, label_col: str
) -> DataFrame:
    return join_labels(
        documents, documents.sparkSession.read.parquet(options.labels), label_col
    )


def _filter_by_quality(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    return documents.filter(
        fit_quality(_load_examples(documents, options, "quality")).score()
        >= options.threshold
    )


def _drop_toxic(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    return documents.filter(
        fit_toxicity(_load_examples(documents, options, "toxic")).score()
        < options.threshold
    )


def _classify_urls(pages: DataFrame, options: argparse.Namespace) -> DataFrame:
    rules = dict.fromkeys(options.allow, ALLOW) | dict.fromkeys(options.block, BLOCK)
    return judge_urls(
        pages, UrlModel.fit(pages.sparkSession.read.parquet(options.labels)), rules
    )


def _redact(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    return redact_documents(
        documents,
        documents.sparkSession.read.parquet(options.seeds) if options.seeds else None,
    )


def _drop_near_duplicates(
    documents: DataFrame, options: argparse.Namespace
) -> DataFrame:
    return drop_near_copies(documents, options.words, options.percent)


def _drop_duplicate_substrings(
    documents: DataFrame, options: argparse.Namespace
) -> DataFrame:
    return drop_repeats(documents, options.length)


def _mix(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    vocabulary = Vocabulary.load(options.tokenizer)
    config = TemperatureConfig(
        evenness=options.evenness, max_epochs=options.max_epochs, budget=options.budget
    )
    return mix_documents(
        documents, vocabulary.count(vocabulary.ids()), config, options.seed
    )


def _pack(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    vocabulary = Vocabulary.load(options.tokenizer, options.end_id)
    return assemble_sequences(
        pack_documents(documents, vocabulary, options.window, seed=options.seed),
        options.window,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gatetally.llm", description="Prepare a text corpus on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("input", help="Parquet file or folder")
        subparser.add_argument("output", help="new Parquet folder")
        subparser.set_defaults(action=action)
        return subparser

    for classifier in (
        add_command(
            "keep-good",
            _filter_by_quality,
            "keep the documents that a quality classifier accepts",
        ),
        add_command(
            "drop-toxic",
            _drop_toxic,
            "drop the documents that a toxicity classifier flags",
        ),
    ):
        classifier.add_argument(
            "--labels",
            required=True,
            help="table of doc_id and quality or toxic, 0 or 1",
        )
        classifier.add_argument(
            "--threshold",
            type=float,
            default=THRESHOLD,
            help="least score that means label 1",
        )

    urls = add_command("judge-urls", _classify_urls, "add a verdict to rows with a url")
    urls.add_argument(
        "--labels", required=True, help="table of url and blocked to learn from"
    )
    for verdict in (ALLOW, BLOCK):
        urls.add_argument(
            f"--{verdict}",
            action="append",
            default=[],
            metavar="RULE",
            help="such as example.com/ads/",
        )

    redact = add_command("redact", _redact, "replace personal data by its kind")
    redact.add_argument(
        "--seeds", help="table of value and kind with further known identifiers"
    )

    add_command(
        "fingerprint",
        lambda df, _: with_signatures(df),
        "add a signature of each text's phrases",
    )
    add_command(
        "drop-copies",
        lambda df, _: drop_copies(df),
        "keep one of the texts equal but for white space",
    )

    near_dedup = add_command(
        "drop-near-copies",
        _drop_near_duplicates,
        "keep one document of each group of similar ones",
    )
    near_dedup.add_argument("--words", type=int, default=5, help="words per shingle")
    near_dedup.add_argument(
        "--percent", type=int, default=80, help="least Jaccard similarity of a link"
    )

    substring_dedup = add_command(
        "drop-repeats",
        _drop_duplicate_substrings,
        "cut out the passages that an earlier document has",
    )
    substring_dedup.add_argument(
        "--length", type=int, default=50, help="bytes of the shortest passage"
    )

    mix = add_command("mix", _mix, "thin large sources and repeat small ones")
    mix.add_argument(
        "--evenness",
        type=float,
        default=TemperatureConfig.evenness,
        help="0 as it is, 1 equal weights",
    )
    mix.add_argument(
        "--max-epochs",
        type=float,
        default=TemperatureConfig.max_epochs,
        help="most readings of a source",
    )
    mix.add_argument(
        "--budget",
        type=float,
        default=TemperatureConfig.budget,
        help="tokens as a multiple of the input's",
    )

    pack = add_command(
        "pack",
        _pack,
        "write training sequences that each hold the corpus's mix of sources",
    )
    pack.add_argument("--window", type=int, default=2048, help="tokens per sequence")
    pack.add_argument(
        "--end-id", type=int, default=1, help="the id that ends every document"
    )
    for command_parser in (mix, pack):
        command_parser.add_argument(
            "--tokenizer",
            help="tokenizers file; by default the byte-level one in TOKENIZER_DIR",
        )
        command_parser.add_argument("--seed", type=int, default=0)
    return parser
