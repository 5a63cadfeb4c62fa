"""Text search jobs over ``book_files``, ``posting_lines`` and ``search_log``.

Two index builds exist side by side, as in the console tools they serve: the ASCII build (the
flagship table that search runs on) and the whole-file letter build. Every book file counts
once, with the content of its latest fetch; documents are named by base name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import base_name
from tallyspark.operators import indexing, positions, search, search_log, sketches
from tallyspark.plans import incremental, read_table
from tallyspark.session import fix_rows, fresh_folder
from tallyspark.sources import books, epoch_log, index_text
from tallyspark.sources.posting_writer import write_postings

# Demonstration parameters: words of the bundled invented corpus (see README).
DEFAULT_TERM = "ques"
DEFAULT_QUERY = "ques klartgor  ques Burspai zzzzqq"
DEFAULT_INDEX_TERM = "withtivast"
TF_SCHEMA = "term string, doc string, freq bigint"


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return books.corpus_docs(read_table(spark, tables_dir, "book_files"))


def _doc_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_files").select(base_name("path").alias("doc"))


def term_frequencies_ascii(spark: SparkSession, tables_dir: str, keep_empty: bool = True) -> DataFrame:
    """ASCII term frequencies per book document: the table search and statistics run on."""
    return indexing.term_frequencies(indexing.tokenize_ascii(_docs(spark, tables_dir), keep_empty))


def _letters_tf(spark: SparkSession, tables_dir: str, keep_empty: bool = True) -> DataFrame:
    return indexing.term_frequencies(indexing.tokenize_letters(_docs(spark, tables_dir), keep_empty))


def _counted_once(tokens: DataFrame) -> DataFrame:
    """Tokens as a table of counts of one, for totals that need no (term, document) aggregate first."""
    return tokens.withColumn("freq", F.lit(1).cast("bigint"))


def _letter_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counted_once(indexing.tokenize_letters(_docs(spark, tables_dir)))


def index_build_by_file(spark: SparkSession, tables_dir: str, output: str | None = None,
                        replace: bool = False) -> DataFrame:
    """Letter-tokenized term frequencies of whole book files, stored as a Parquet table.

    With ``output``, the table is written there as a new version (an existing table is refused
    unless ``replace``; replacing keeps older versions and deletes nothing) and the written
    version is returned. Read it later with ``epoch_log.read_version(spark, output, TF_SCHEMA)``.
    """
    tf = _letters_tf(spark, tables_dir)
    if output is None:
        return tf
    epoch_log.write_version(tf.select("term", "doc", F.col("freq").cast("bigint").alias("freq")),
                            output, replace=replace)
    return epoch_log.read_version(spark, output, TF_SCHEMA)


def term_frequencies_letters_no_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter-tokenized term frequencies without the empty term."""
    return _letters_tf(spark, tables_dir, keep_empty=False)


def _export_text(spark: SparkSession, tf: DataFrame, output: str | None, report: str | None, max_postings: int | None) -> DataFrame:
    """Write ``tf`` as posting text and the names that it cannot hold as CSV; ``term, postings, line`` as written."""
    output = output or fresh_folder(spark, "index-text")
    tf = fix_rows(tf)
    index_text.unwritable_docs(tf).write.mode("errorifexists").csv(report or output.rstrip("/") + "_left_out")
    if max_postings is None:
        write_postings(index_text.writable(tf), output)
    else:
        index_text.write_index_text(indexing.index_lines(tf, max_postings)[0], output)
    term = F.substring_index("value", "\t", 1)
    return spark.read.text(output).select(term.alias("term"), F.substr("value", F.length(term) + 2).alias("postings"), F.col("value").alias("line"))


def index_build_by_line(spark: SparkSession, corpus_root: str, output: str | None = None,
                        report: str | None = None, max_postings: int | None = None) -> DataFrame:
    """Index a folder of book files read line by line: one posting-text line per term.

    Every file below ``corpus_root`` is tagged with its base name; terms are ASCII terms, which never run over a
    line's end, so large files are read in pieces by many tasks. Lines are written sorted by term to ``output``, by
    default a new folder in the shared checkpoint folder (an existing folder is refused), and read back. Documents whose
    names hold white space cannot be written; their names go to ``report`` (default ``<output>_left_out``). ``max_postings``
    lets a common term's postings span several lines.
    """
    pieces = books.read_corpus_pieces(spark, corpus_root)
    return _export_text(spark, indexing.term_frequencies(indexing.tokenize_ascii(pieces)), output, report, max_postings)


def folder_index_build(spark: SparkSession, corpus_root: str, output: str | None = None) -> DataFrame:
    """Letter-tokenized term frequencies of every file below ``corpus_root``, read whole and stored as a table.

    ``output`` defaults to a new folder in the shared checkpoint folder; the stored table is returned.
    """
    tf = indexing.term_frequencies(indexing.tokenize_letters(books.read_corpus_pieces(spark, corpus_root)))
    folder = output or fresh_folder(spark, "folder-index")
    epoch_log.write_version(tf.select("term", "doc", F.col("freq").cast("bigint").alias("freq")), folder)
    return epoch_log.read_version(spark, folder, TF_SCHEMA)


def document_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` terms that set each book apart from the rest of the corpus."""
    return search.document_keywords(fix_rows(term_frequencies_ascii(spark, tables_dir, keep_empty=False)), k)


def inverted_index(spark: SparkSession, tables_dir: str, max_postings: int | None = None) -> DataFrame:
    """Each ASCII term's postings in one row, highest count first, ties by document.

    ``max_postings`` splits long posting lists over several rows (see the operator).
    """
    return indexing.inverted_index(term_frequencies_ascii(spark, tables_dir), max_postings)


def inverted_index_chunked(spark: SparkSession, tables_dir: str, max_postings: int = 10_000) -> DataFrame:
    """Each ASCII term's postings in rows of at most ``max_postings``, every posting kept.

    Rows are ``term, chunk, postings, n_docs, total``; chunk 0 holds the highest counts, and
    within and across chunks postings run by count descending, then document. A term found in
    every document stays within bounded rows however large the corpus grows.
    """
    return indexing.inverted_index(term_frequencies_ascii(spark, tables_dir), max_postings)


def index_text_export(spark: SparkSession, tables_dir: str, output: str | None = None,
                      report: str | None = None, max_postings: int | None = None) -> DataFrame:
    """The letter-tokenized table as posting text the console client loads: ``term, line`` as written.

    Files go where :func:`index_build_by_line` puts them. Lines are written pair by pair, so a common term's list is
    never held as a whole; ``max_postings`` spreads it over several lines, which the loader sums back.
    """
    return _export_text(spark, _letters_tf(spark, tables_dir), output, report, max_postings).select("term", "line")


def index_load(spark: SparkSession, tables_dir: str, output: str | None = None,
               quarantine: str | None = None) -> DataFrame:
    """A stored posting-text index as ``term, doc, freq``: all part files, split postings summed.

    Malformed lines are left out whole; with ``quarantine`` they are written there with their
    part file and line number. With ``output`` the table is written as Parquet.
    """
    lines = read_table(spark, tables_dir, "posting_lines")
    tf = index_text.load_index_text(lines)
    if quarantine is not None:
        index_text.malformed_index_lines(lines).write.mode("errorifexists").parquet(quarantine)
    if output is not None:
        tf.write.mode("errorifexists").parquet(output)
        return spark.read.parquet(output)
    return tf


def stored_index_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term of the stored index: distinct documents, total count and largest count."""
    tf = index_load(spark, tables_dir)
    return tf.groupBy("term").agg(F.count(F.lit(1)).cast("bigint").alias("n_docs"),
                                  F.sum("freq").cast("bigint").alias("total"),
                                  F.max("freq").cast("bigint").alias("max_freq"))


def index_union(spark: SparkSession, tables_dir: str, disjoint: bool = False) -> DataFrame:
    """The stored index plus the book corpus's ASCII counts, as one term-frequency table.

    ``disjoint=True`` skips re-aggregating; use it only when no (term, doc) is in both.
    """
    return indexing.union_indexes(index_load(spark, tables_dir),
                                  term_frequencies_ascii(spark, tables_dir), disjoint=disjoint)


def document_catalog(spark: SparkSession, tables_dir: str, ordinal: int | None = None) -> DataFrame:
    """Distinct documents numbered from 0 in ascending binary order of name.

    With ``ordinal``, only that entry (no row when the ordinal is unknown).
    """
    catalog = indexing.document_catalog(_doc_names(spark, tables_dir))
    return catalog if ordinal is None else catalog.where(F.col("ordinal") == ordinal)


def document_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base names shared by several paths, whose counts merge when named by base name."""
    bf = read_table(spark, tables_dir, "book_files").select(base_name("path").alias("doc"), "path")
    per_path = bf.groupBy("doc", "path").agg(F.count(F.lit(1)).alias("rows"))
    grouped = per_path.groupBy("doc").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_paths"),
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.sort_array(F.collect_list("path")).alias("paths"))
    return grouped.where(F.col("n_paths") >= 2)


def keyword_lookup(spark: SparkSession, tables_dir: str, term: str = DEFAULT_INDEX_TERM) -> DataFrame:
    """One term's postings from the stored index, highest count first.

    Only lines starting with ``term<TAB>`` can hold the term; that prefix test reaches the
    Parquet scan, so row groups of a term-sorted index are skipped.
    """
    lines = read_table(spark, tables_dir, "posting_lines").where(F.col("line").startswith(term + "\t"))
    return search.keyword_lookup(index_text.load_index_text(lines), term)


def ranked_search(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Documents holding any query word, ranked by summed counts, over the ASCII index."""
    return search.ranked_search(term_frequencies_ascii(spark, tables_dir), query)


def ranked_search_letters(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """The same ranked search over the letter-tokenized index."""
    return search.ranked_search(_letters_tf(spark, tables_dir), query)


def missing_terms(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Query words the ASCII index does not hold, one row per occurrence."""
    return search.missing_terms(term_frequencies_ascii(spark, tables_dir), query)


def index_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry of the letter-tokenized index as a printable line."""
    return search.index_dump(_letters_tf(spark, tables_dir))


def term_total(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Occurrences of one term in the letter-tokenized corpus."""
    return search.term_total(_letter_tokens(spark, tables_dir), term)


def corpus_total(spark: SparkSession, tables_dir: str, keep_empty: bool = True) -> DataFrame:
    """Tokens in the letter-tokenized corpus, empty terms included by default."""
    return search.corpus_total(_letter_tokens(spark, tables_dir), keep_empty)


def term_corpus_share(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Percentage of all letter-tokenized corpus tokens that are one term."""
    return search.term_corpus_share(_letter_tokens(spark, tables_dir), term)


def document_lengths(spark: SparkSession, tables_dir: str, doc: str | None = None) -> DataFrame:
    """Tokens per document of the letter-tokenized corpus, or of one document."""
    return search.document_lengths(_letter_tokens(spark, tables_dir), doc)


def term_document_share(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM,
                        doc: str | None = None) -> DataFrame:
    """Percentage of each (or one) document's tokens that are one term."""
    return search.term_document_share(_letter_tokens(spark, tables_dir), term, doc)


def term_shares_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ASCII term's total, document count and share of all tokens, in one pass."""
    return search.term_shares_all(term_frequencies_ascii(spark, tables_dir))


def tokenizer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, token and term counts under both tokenizers and the terms they share."""
    return search.tokenizer_comparison(_docs(spark, tables_dir), _doc_names(spark, tables_dir))


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_log")


def search_log_ranked_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged search answered against the ASCII index: ranked documents per query."""
    return search_log.ranked_results(_log(spark, tables_dir), term_frequencies_ascii(spark, tables_dir))


def search_log_missing_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of logged searches that the ASCII index does not hold."""
    return search_log.missing_words(_log(spark, tables_dir), term_frequencies_ascii(spark, tables_dir))


def search_log_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged single-word lookup answered against the stored index.

    Only the posting lines of looked-up words are parsed: the raw lines are cut down by a
    semi-join with the log's words first.
    """
    log = _log(spark, tables_dir)
    lines = search_log.lines_for_words(read_table(spark, tables_dir, "posting_lines"),
                                       search_log.lookup_words(log))
    return search_log.lookups(log, index_text.load_index_text(lines))


def search_log_term_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged 'total' command answered against the letter-tokenized corpus."""
    return search_log.term_totals(_log(spark, tables_dir), _letters_tf(spark, tables_dir))


def search_log_corpus_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged corpus-share command answered against the letter-tokenized corpus."""
    return search_log.corpus_shares(_log(spark, tables_dir), _letters_tf(spark, tables_dir))


def search_log_doc_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged document-share command answered against the letter-tokenized corpus."""
    return search_log.doc_shares(_log(spark, tables_dir), _letters_tf(spark, tables_dir))


def store_word_places(spark: SparkSession, tables_dir: str, output: str) -> tuple[DataFrame, DataFrame]:
    """Store the corpus as tokens and as places of terms, sorted by term, below ``output``; both tables as read back."""
    pieces = books.path_pieces(read_table(spark, tables_dir, "book_files"), positions.PIECE_CHARS, positions.PIECES_TOGETHER)
    epoch_log.write_version(positions.token_pieces(pieces), f"{output}/texts")
    texts = epoch_log.read_version(spark, f"{output}/texts", positions.TEXTS_SCHEMA)
    places = positions.term_places(texts).repartitionByRange("term", "path").sortWithinPartitions("term", "path", "piece")
    epoch_log.write_version(places, f"{output}/places")
    return texts, epoch_log.read_version(spark, f"{output}/places", positions.PLACES_SCHEMA)


def phrase_search_log(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every logged search of several words answered as a phrase: the words side by side and in order.

    Answers come from stored word places (see :func:`store_word_places`), by default in a new folder in the shared
    checkpoint folder.
    """
    texts, places = store_word_places(spark, tables_dir, output or fresh_folder(spark, "word-places"))
    return positions.phrase_results(_log(spark, tables_dir), places, positions.piece_starts(texts))


def search_result_pages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every logged search with its ten best books, each with the passage that best shows the words searched for.

    Like :func:`phrase_search_log`, it answers from stored word places.
    """
    texts, places = store_word_places(spark, tables_dir, output or fresh_folder(spark, "word-places"))
    return positions.result_pages(_log(spark, tables_dir), texts, places)


def next_word_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five words that most often follow each word of the corpus, to complete searches while they are typed."""
    return search.next_terms(books.latest_texts(read_table(spark, tables_dir, "book_files")))


def search_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client session: its span, its searches without an answer, and those the user then mended."""
    return search_log.sessions(_log(spark, tables_dir), term_frequencies_ascii(spark, tables_dir))


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest indexed term for every searched word that the ASCII index lacks."""
    return search_log.spelling_suggestions(_log(spark, tables_dir), term_frequencies_ascii(spark, tables_dir))


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size under both tokenizers (HyperLogLog++, 1% standard error)."""
    return sketches.approx_distinct_terms({
        "ascii": indexing.tokenize_ascii(_docs(spark, tables_dir)),
        "letters": indexing.tokenize_letters(_docs(spark, tables_dir))})


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent ASCII terms of the corpus with their totals."""
    return sketches.top_terms(_counted_once(indexing.tokenize_ascii(_docs(spark, tables_dir))), k)


REPLAY_COLUMNS = ["query_id", "command", "doc", "term", "value", "total", "pct", "rank"]


def query_log_replay(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Answer every logged command of the search log, one long table of answers.

    Searches run on the ASCII index, lookups on the stored posting-text index, and totals, shares
    and dumps on the letter index - the index each console command used. Columns:
    ``query_id, command, doc, term, value, total, pct, rank`` where ``value`` is the score,
    count or total the command reports. A dump is answered by one row per logged dump holding
    the number of entries. The answers are written to ``<output>/answers``, partitioned by command, and the
    dump lines themselves once to ``<output>/dump_lines``; ``output`` is by default a new folder in the shared checkpoint folder.
    """
    log = _log(spark, tables_dir)
    ascii_tf = term_frequencies_ascii(spark, tables_dir)
    letters = fix_rows(_letters_tf(spark, tables_dir))
    stored = index_text.load_index_text(search_log.lines_for_words(
        read_table(spark, tables_dir, "posting_lines"), search_log.lookup_words(log)))

    def shape(df: DataFrame, command: str, **cols) -> DataFrame:
        exprs = {"doc": "string", "term": "string", "value": "bigint", "total": "bigint",
                 "pct": "double", "rank": "int"}
        return df.select("query_id", F.lit(command).alias("command"), *[
            (F.col(cols[c]) if c in cols else F.lit(None)).cast(t).alias(c) for c, t in exprs.items()])

    entries = letters.agg(F.count(F.lit(1)).alias("n")).scalar()
    dumps = search_log.logged(log, "dump").select("query_id", entries.alias("n"))
    parts = {
        "search": shape(search_log.ranked_results(log, ascii_tf), "search", doc="doc", value="score", rank="rank"),
        "lookup": shape(search_log.lookups(log, stored), "lookup", doc="doc", value="freq", rank="rank"),
        "total": shape(search_log.term_totals(log, letters), "total", term="term", value="total"),
        "corpus_share": shape(search_log.corpus_shares(log, letters), "corpus_share", term="term", value="freq",
                              total="total", pct="pct"),
        "doc_share": shape(search_log.doc_shares(log, letters), "doc_share", doc="doc", term="term", value="freq",
                           total="total", pct="pct"),
        "dump": shape(dumps, "dump", value="n"),
    }
    output = output or fresh_folder(spark, "answers")
    # One write per command gives the partitioned layout without sorting the answers by command first.
    for command, part in parts.items():
        part.drop("command").write.mode("errorifexists").parquet(f"{output}/answers/command={command}")
    search.index_dump(letters).select("line").write.mode("errorifexists").text(f"{output}/dump_lines")
    return spark.read.parquet(f"{output}/answers").select(*REPLAY_COLUMNS)


def _store_index(tf: DataFrame, output: str, replace: bool = False) -> DataFrame:
    """``tf`` stored at ``output`` and read back.

    Every file is sorted by term, so a search for a few words reads only some pages of each. The counts stay in the
    tasks that added them up: a common order over all files would send the whole index through a second shuffle.
    """
    rows = tf.select("term", "doc", F.col("freq").cast("bigint").alias("freq")).sortWithinPartitions("term", "doc")
    epoch_log.write_version(rows, output, replace=replace)
    return epoch_log.read_version(tf.sparkSession, output, TF_SCHEMA)


def store_ascii_index(spark: SparkSession, tables_dir: str, output: str, replace: bool = False) -> DataFrame:
    """The ASCII term-frequency table, stored in files sorted by term and read back."""
    return _store_index(term_frequencies_ascii(spark, tables_dir), output, replace)


def index_store_and_answer(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Build the ASCII index once, store it, and answer every logged search and lookup from the store.

    Below ``output`` (by default a new folder in the shared checkpoint folder) lie the ``index`` and the words
    that it does not hold, ``missing``.
    """
    folder = output or fresh_folder(spark, "index")
    tf = store_ascii_index(spark, tables_dir, f"{folder}/index")
    log = _log(spark, tables_dir)
    words = search_log.command_words(log)
    words.join(tf.select("term").distinct(), "term", "left_anti").write.parquet(f"{folder}/missing")
    return search_log.answers(log, tf)


def stored_index_answers(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store the letter-tokenized index once and answer every logged total and share question from the store.

    Below ``output`` (by default a new folder in the shared checkpoint folder) lie the ``index``, sorted by term, and the
    ``lengths`` of its documents.
    """
    folder = output or fresh_folder(spark, "letter-index")
    stored = _store_index(_letters_tf(spark, tables_dir), f"{folder}/index")
    epoch_log.write_version(search.document_lengths(stored), f"{folder}/lengths")
    lengths = epoch_log.read_version(spark, f"{folder}/lengths", "doc string, total bigint")
    return search_log.statistics_answers(_log(spark, tables_dir), stored, lengths)


def document_register(spark: SparkSession, tables_dir: str, store: str | None = None, batches: int = 4) -> DataFrame:
    """Documents numbered in the order in which they were first fetched; a number once given never changes.

    The table is taken in ``batches`` by time of fetch, as a job that runs from time to time would meet it. ``store`` is
    by default a new folder in the shared checkpoint folder.
    """
    store = store or fresh_folder(spark, "register")
    files = read_table(spark, tables_dir, "book_files").select("path", "fetched_at")
    moment = F.unix_micros("fetched_at")
    cuts = files.agg(F.percentile_approx(moment, [i / batches for i in range(1, batches)])).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    for number, (after, upto) in enumerate(zip(bounds, bounds[1:])):
        batch = files.where((F.lit(True) if after is None else moment > after) & (F.lit(True) if upto is None else moment <= upto))
        incremental.register_documents(spark, store, batch, number)
    return incremental.registered_documents(spark, store)
