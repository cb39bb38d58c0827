"""Load filings and prices, build datasets from them, and study how the text relates to the price."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from filingwake.operators.network import NetworkEncoder
from filingwake.operators.tuning import WalkForward
from filingwake.plans import (
    backtest,
    classifiers,
    datasets,
    exploration,
    features,
    ingest,
    legacy,
    lengths,
    models,
    pipelines,
    priced_store,
    prices,
    quality,
    refresh,
    relational,
    section_store,
    text,
    token_updates,
    words,
)
from filingwake.plans.warehouse import Warehouse
from filingwake.session import build_session
from filingwake.sources.catalog import TABLE_KEYS
from filingwake.sources.database import Database
from filingwake.streaming import loads, studies
from filingwake.streaming.runner import Schedule

LOADERS = {
    "quotes": {"table": ingest.load_quotes_to_table, "csv": ingest.export_quotes_csv},
    "companies": {
        "table": ingest.load_companies_to_table,
        "csv": ingest.export_companies_csv,
    },
    "reports": {
        "table": ingest.load_reports_to_table,
        "csv": ingest.export_reports_csv,
    },
}
DATASETS = {
    "full-text": datasets.build_full_text_dataset,
    "mda": datasets.build_mda_dataset,
    "bucketed-mda": section_store.bucketed_mda_dataset,
    "sections": datasets.build_section_dataset,
    "tokens": datasets.build_token_dataset,
}
STREAMS = {
    "quotes": loads.stream_quote_load,
    "reports": loads.stream_report_load,
    "prices": studies.stream_event_study,
    "words": studies.stream_class_word_counts,
}
MODELS = {model.name: model for model in (*models.MODELS, models.THREE_WAY_DIRECTION)}
QUERIES = (
    ingest.watchlist_cik_lookup,
    quality.match_files_to_tickers,
    quality.parse_filing_headers,
    quality.compact_quote_history,
    quality.table_rule_violations,
    quality.failed_responses,
    relational.run_dataset_sql_file,
    relational.run_training_sql_file,
    relational.event_window_returns,
    prices.event_study_prices,
    prices.close_before_publication,
    prices.closes_after_publication,
    prices.closes_on_or_after_horizon,
    prices.direction_targets,
    prices.horizon_returns,
    prices.price_coverage,
    prices.index_relative_targets,
    prices.published_index_targets,
    text.clean_filing_text,
    text.noun_lemma_map,
    text.extract_mda_section,
    text.extract_market_risk_section,
    text.extract_risk_factors_section,
    lengths.length_summary,
    lengths.approx_length_quartiles,
    lengths.length_histogram,
    lengths.length_box_stats,
    lengths.long_report_share,
    lengths.long_report_date_summary,
    lengths.long_report_top_tickers,
    lengths.long_report_top_periods,
    lengths.target_balance,
    lengths.length_normality_test,
    lengths.length_moment_test,
    lengths.length_rank_test,
    lengths.company_exact_rank_tests,
    lengths.section_length_rank_tests,
    words.top_words_by_class,
    words.class_only_words,
    words.word_rank_shift,
    words.word_direction_tests,
    words.section_top_words,
    words.top_bigrams_by_class,
    words.hashed_bigram_buckets,
    words.hashed_bigram_vectors,
    words.signed_bigram_buckets,
    words.approx_ngram_vocabulary,
    words.approx_frequent_bigrams,
    features.model_input_rows,
    features.holdout_split,
    features.mda_slices,
    features.bow_unigram_counts,
    features.bow_bigram_counts,
    features.bow_trigram_counts,
    features.tfidf_unigram_weights,
    features.tfidf_up_to_bigram_weights,
    features.tfidf_up_to_trigram_weights,
    features.mean_pooled_embeddings,
    features.padded_batch_embeddings,
    classifiers.classification_report,
    classifiers.term_weights_l2,
    classifiers.slice_position_search,
)

Arguments = argparse.Namespace


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load one feed into its table, or export it as a dated CSV."""
    return LOADERS[args.feed][args.to](spark, args.data, args.output, args.files)


def load_all(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load all three feeds and build the discussion datasets."""
    return ingest.raw_feeds_to_dataset(spark, args.data, args.output, args.files)


def refresh_prices(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load new candles and update the stored closes and targets."""
    return refresh.refresh_prices_after_load(spark, args.data, args.output)


def store(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy a table of plain Parquet files into a warehouse: sorted by ticker and, for reports, in buckets."""
    return Warehouse(spark, args.data, args.output).table(args.table).read()


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fold a loaded table's batches and updates into one snapshot, in as many buckets as its size asks for."""
    table = Warehouse(spark, args.data, args.data).table(args.table)
    table.compact()
    return table.read()


def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep a table current from the files that land."""
    if args.files and args.table not in LOADERS:
        raise SystemExit("--files is for the quotes and reports streams only.")
    files = {"files_dir": args.files} if args.files else {}
    schedule = Schedule(args.files_per_batch, args.interval, args.settle_seconds)
    return STREAMS[args.table](spark, args.data, args.output, schedule, **files)


def dataset(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build a training or analysis dataset."""
    return DATASETS[args.content](spark, args.data, args.output)


def update_tokens(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load new candles and filings, and update the token dataset without cleaning its texts again."""
    return token_updates.update_token_dataset(
        spark, args.data, args.output, args.files, args.dataset
    )


def learn_lemmas(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a noun lexicon that is learned from the filings' own words."""
    return text.build_learned_lemma_map(
        spark, args.data, args.output, args.min_documents
    )


def word_study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank words and pairs from filings and closes that are stored in the same buckets."""
    return priced_store.bucketed_word_study(spark, args.data, args.output)


def update_study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load new candles and filings, and carry the bucketed closes forward without searching all quotes again."""
    return priced_store.update_bucketed_study(spark, args.data, args.output, args.files)


def update_sections(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load new candles and filings, and update the stored sections and closes without searching any text again."""
    return section_store.update_section_dataset(
        spark, args.data, args.output, args.files
    )


def import_datasets(spark: SparkSession, args: Arguments) -> DataFrame:
    """Turn legacy CSV datasets without filing ids into ones that explore and classify can read."""
    return legacy.import_datasets(
        spark, args.output, args.full_text, args.mda, args.tokens, args.reject_malformed
    )


def explore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write all tables of the exploratory study."""
    return exploration.exploratory_report(spark, args.data, args.output, args.dataset)


def classify(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train one classifier and write its scores."""
    encoder = NetworkEncoder(*args.network, args.max_tokens) if args.network else None
    model = replace(MODELS[args.model], max_fit_rows=args.max_fit_rows)
    return classifiers.classify(
        spark, args.data, model, args.output, args.dataset, encoder
    )


def fit_pipeline(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit a classifier as a Spark ML pipeline, save it, and predict with the saved copy."""
    return pipelines.classify_with_saved_pipeline(
        spark, args.data, args.output, MODELS[args.model], args.dataset
    )


def tune(spark: SparkSession, args: Arguments) -> DataFrame:
    """Choose a classifier's loss weight by predicting each recent year from the years before, and save its pipeline."""
    model = MODELS[args.model]
    return pipelines.tune_pipeline_by_year(
        spark, args.data, args.output, model, args.loss_weights, args.years
    )


def compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train all nine classifiers and compare them with the majority class."""
    return classifiers.model_comparison(spark, args.data, args.output, args.dataset)


def walk_forward(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replay trading on the filings' text year by year."""
    return backtest.walk_forward_backtest(spark, args.data, args.output)


def score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score newly landed annual filings with a saved classifier."""
    return classifiers.score_new_filings(
        spark, args.data, args.output, args.saved_model, args.files
    )


def embed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a transformer's embeddings of one model's discussion slice."""
    encoder = NetworkEncoder(*args.network, args.max_tokens)
    return features.embed_discussions(
        spark, args.data, encoder, MODELS[args.model], args.output
    )


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute one analysis by name."""
    return next(job for job in QUERIES if job.__name__ == args.name)(spark, args.data)


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL file against the tables."""
    if args.warehouse:
        return relational.run_warehouse_sql_file(
            spark, args.data, args.warehouse, args.file, args.parameters
        )
    run = (
        relational.run_legacy_sql_file
        if args.database_names
        else relational.run_sql_file
    )
    return run(spark, args.data, args.file, args.parameters)


def import_database(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the quotes, companies and reports of a relational database."""
    options = (
        json.loads(args.options_file.read_text(encoding="utf-8"))
        if args.options_file
        else {}
    )
    return relational.import_database(
        spark, Database(args.url, options, args.connections), args.output
    )


def build_parser() -> argparse.ArgumentParser:
    """One subcommand for each function above, named after it."""
    parser = argparse.ArgumentParser(prog="filingwake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "--data": {
            "required": True,
            "help": "folder that holds the tables as <name>.parquet",
        },
        "--output": {"required": True, "help": "folder to write into"},
        "--files": {
            "help": "folder tree of .txt filings or <ticker>.json responses, instead of the feed's table"
        },
        "--dataset": {"help": "path of a dataset that was built or imported earlier"},
        "--max-tokens": {
            "type": int,
            "default": NetworkEncoder.max_tokens,
            "help": "context length of the network",
        },
    }
    network = {
        "nargs": 2,
        "metavar": ("ONNX", "TOKENIZER"),
        "help": "a transformer and its tokenizer.json",
    }

    def add(
        run: Callable[[SparkSession, Arguments], DataFrame], *options: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(option, **shared[option])
        command.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="also write the result as Parquet to this new path",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        return command

    command = add(load, "--data", "--output", "--files")
    command.add_argument("feed", choices=LOADERS)
    command.add_argument("--to", choices=("table", "csv"), default="table")

    add(load_all, "--data", "--output", "--files")
    add(refresh_prices, "--data", "--output")
    add(store, "--data", "--output").add_argument("table", choices=TABLE_KEYS)
    add(compact, "--data").add_argument("table", choices=TABLE_KEYS)

    command = add(stream, "--data", "--output", "--files")
    command.add_argument("table", choices=STREAMS)
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--interval",
        help='keep running and look for files this often, as in "1 minute"',
    )
    command.add_argument(
        "--settle-seconds",
        type=float,
        help="skip folders of --files that are unchanged for so long",
    )

    add(dataset, "--data", "--output").add_argument("content", choices=DATASETS)
    add(update_tokens, "--data", "--output", "--files", "--dataset")
    command = add(learn_lemmas, "--data", "--output")
    command.add_argument(
        "--min-documents", type=int, default=1, help="filings that must hold a singular"
    )
    add(word_study, "--data", "--output")
    add(update_study, "--data", "--output", "--files")
    add(update_sections, "--data", "--output", "--files")
    command = add(import_datasets, "--output")
    for kind in ("--full-text", "--mda", "--tokens"):
        command.add_argument(
            kind,
            nargs="+",
            default=(),
            metavar="CSV",
            help="files or folders of this kind",
        )
    command.add_argument(
        "--reject-malformed",
        action="store_true",
        help="set unreadable records aside and go on",
    )
    add(explore, "--data", "--output", "--dataset")

    command = add(classify, "--data", "--output", "--dataset", "--max-tokens")
    command.add_argument("model", choices=MODELS)
    command.add_argument("--network", **network)
    command.add_argument(
        "--max-fit-rows",
        type=int,
        default=models.MAX_FIT_ROWS,
        help="train filings of a term model",
    )

    command = add(fit_pipeline, "--data", "--output", "--dataset")
    command.add_argument("model", choices=MODELS)
    command = add(tune, "--data", "--output")
    command.add_argument("model", choices=MODELS)
    command.add_argument(
        "--loss-weights",
        nargs="+",
        type=float,
        default=pipelines.LOSS_WEIGHTS,
        metavar="WEIGHT",
    )
    command.add_argument(
        "--years",
        type=int,
        default=WalkForward.n_folds,
        help="recent years to score on",
    )
    add(compare, "--data", "--output", "--dataset")
    add(walk_forward, "--data", "--output")
    add(score, "--data", "--output", "--files").add_argument(
        "--saved-model", help="by default one is trained first"
    )

    command = add(embed, "--data", "--output", "--max-tokens")
    command.add_argument(
        "model", choices=[model.name for model in models.EMBEDDING_MODELS]
    )
    command.add_argument("--network", required=True, **network)

    names = [job.__name__ for job in QUERIES]
    add(query, "--data").add_argument(
        "name", choices=names, metavar="name", help=", ".join(names)
    )
    command = add(sql, "--data")
    command.add_argument("file")
    tables = command.add_mutually_exclusive_group()
    tables.add_argument(
        "--database-names", action="store_true", help="use names such as quotes.close"
    )
    tables.add_argument(
        "--warehouse",
        help="folder that keeps the views filing_closes and filing_sections",
    )
    command.add_argument(
        "--parameters",
        type=json.loads,
        help='JSON values for each :name, as in {"days": 5}',
    )

    command = add(import_database, "--output")
    command.add_argument("url", help="JDBC url")
    command.add_argument(
        "--options-file",
        type=Path,
        help="JSON object of JDBC options, such as user and password",
    )
    command.add_argument("--connections", type=int, default=Database.connections)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.master)
    result = args.run(spark, args)
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.schema(result.schema).parquet(args.save)
    if args.show:
        result.show(args.show, truncate=40)
