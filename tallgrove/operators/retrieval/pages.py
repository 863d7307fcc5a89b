"""Page extraction from documents stored in a binary ``body`` column."""

from __future__ import annotations

import io
from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallgrove.execution import with_pushdown_barrier, columns_except

# An extractor maps a file's bytes to a struct holding its ``pages``, or an ``error`` if it cannot be read.
Extractor = Callable[[Column], Column]

_PDF_SIGNATURE = b"%PDF-"


def text_pages(body: Column) -> Column:
    """Extract pages from UTF-8 text by splitting on form feeds."""
    text = body.cast("string")
    error = F.when(body.isNull(), "no content").when(
        ~F.is_valid_utf8(text), "not UTF-8"
    )
    return F.struct(
        F.when(error.isNull(), F.split(text, "\f")).alias("pages"), error.alias("error")
    )


def make_python_extractor(
    read_file: Callable[..., Sequence[str]],
) -> Callable[..., Column]:
    """Wrap a function that returns one file's pages as an extractor UDF. Exceptions are captured in ``error``.

    Any columns after the file body are passed to the function as additional arguments.
    """

    def try_read_file(body: bytes | None, *args: object) -> dict:
        if body is None:
            return {"error": "no content"}
        try:
            return {"pages": list(read_file(body, *args))}
        except Exception as exc:
            return {"error": f"{type(exc).__name__}: {exc}"}

    @F.arrow_udf("pages array<string>, error string")
    def extract(*columns: pa.Array) -> pa.Array:
        result_type = pa.struct({"pages": pa.list_(pa.string()), "error": pa.string()})
        return pa.array(
            [try_read_file(*(value.as_py() for value in row)) for row in zip(*columns)],
            result_type,
        )

    return extract


def open_pdf(body: bytes) -> Sequence:
    """Return the page objects of a PDF without extracting their text."""
    import pypdf

    return pypdf.PdfReader(io.BytesIO(body)).pages


def read_pdf(
    body: bytes,
    start: int = 0,
    stop: int | None = None,
    open_file: Callable[[bytes], Sequence] = open_pdf,
) -> list[str]:
    """Return the text of each PDF page from ``start`` up to but excluding ``stop`` (all pages by default)."""
    pages = open_file(body)
    return [
        pages[page_no].extract_text() or "" for page_no in range(len(pages))[start:stop]
    ]


def pdf_or_text_pages(
    body: Column, read_file: Callable[[bytes], Sequence[str]] = read_pdf
) -> Column:
    """Extract pages from a mix of PDF and text files, detecting the format by its magic bytes.

    Only PDFs are sent to the Python UDF. They require ``pypdf`` on the executors; without it, each PDF is
    reported as unreadable with the import error.
    """
    is_pdf = F.startswith(body, F.lit(_PDF_SIGNATURE))
    return F.when(
        is_pdf, make_python_extractor(read_file)(F.when(is_pdf, body))
    ).otherwise(text_pages(body))


def read_pages(files: DataFrame, extractor: Extractor = text_pages) -> DataFrame:
    """Return one row per non-empty page, with ``page_no`` (0-based; empty pages leave gaps) and ``page_text``.

    An unreadable file produces one row with an ``error`` and no page. Columns other than ``body`` are passed through.
    """
    passthrough_cols = columns_except(files, "body")
    extracted = with_pushdown_barrier(files, "_file", extractor(F.col("body")))
    pages = extracted.select(*passthrough_cols, "_file.error", "_file.pages").select(
        *passthrough_cols,
        F.posexplode_outer("pages").alias("page_no", "page_text"),
        "error",
    )
    return pages.filter((F.col("page_text") != "") | F.col("error").isNotNull())


def read_pages_in_ranges(
    files: DataFrame,
    pages_per_task: int = 100,
    open_file: Callable[[bytes], Sequence] = open_pdf,
) -> DataFrame:
    """Read PDF and text files like :func:`read_pages`, splitting long PDFs into page ranges read in parallel.

    Only PDFs with more than ``pages_per_task`` pages are shuffled. Each range needs a copy of its file, so ranges
    are widened if they would outnumber the cores. If any range fails, the whole file is reported as unreadable.
    """

    def count_pages(body: bytes | None) -> int:
        try:
            return len(open_file(body)) if body else 0
        except Exception:
            # Fall back to reading the file unsplit, which reports the error.
            return 0

    @F.arrow_udf("int")
    def count_pages_udf(bodies: pa.Array) -> pa.Array:
        return pa.array([count_pages(body.as_py()) for body in bodies], pa.int32())

    passthrough_cols = columns_except(files, "body")
    cores = files.sparkSession.sparkContext.defaultParallelism
    body = F.col("body")
    n_pages = F.col("_n_pages")
    start = F.col("_start")
    read_file = partial(read_pdf, open_file=open_file)
    counted = with_pushdown_barrier(
        files,
        "_n_pages",
        count_pages_udf(F.when(F.startswith(body, F.lit(_PDF_SIGNATURE)), body)),
    )
    unsplit_files = counted.filter(n_pages <= pages_per_task).drop("_n_pages")
    long_pdfs = counted.filter(n_pages > pages_per_task)

    range_size = F.greatest(F.lit(pages_per_task), F.ceil(n_pages / cores)).cast("int")
    ranges = long_pdfs.select(
        "*",
        F.sha2(body, 256).alias("_digest"),
        F.explode(F.sequence(F.lit(0), n_pages - 1, range_size)).alias("_start"),
    ).repartition(cores)
    extracted = with_pushdown_barrier(
        ranges,
        "_range",
        make_python_extractor(read_file)(body, start, start + range_size),
    )
    first_error = F.min_by(
        "_range.error", F.when(F.col("_range.error").isNotNull(), start)
    )
    with_file_error = extracted.withColumn(
        "error", first_error.over(Window.partitionBy("_digest"))
    )
    page_cols = F.posexplode_outer(
        F.when(F.col("error").isNull(), F.col("_range.pages"))
    ).alias("page_no", "page_text")
    pages = with_file_error.select(*passthrough_cols, start, page_cols, "error").filter(
        (F.col("page_text") != "") | (F.col("error").isNotNull() & (start == 0))
    )
    long_pdf_pages = pages.withColumn("page_no", start + F.col("page_no")).drop(
        "_start"
    )
    return read_pages(
        unsplit_files, partial(pdf_or_text_pages, read_file=read_file)
    ).unionByName(long_pdf_pages)


def check_corpus_size(
    files: DataFrame,
    group_cols: Sequence[str],
    min_files: int = 2,
    min_pages: int = 50,
    extractor: Extractor = text_pages,
) -> DataFrame:
    """Count the files and pages (including empty pages) per corpus, and flag whether it meets both minimums."""
    page_counts = files.select(
        *group_cols, F.array_size(extractor(F.col("body"))["pages"]).alias("pages")
    )
    totals = page_counts.groupBy(*group_cols).agg(
        F.count("pages").alias("readable_files"),
        F.count_if(F.col("pages").isNull()).alias("unreadable_files"),
        F.coalesce(F.sum("pages"), F.lit(0)).alias("page_count"),
    )
    return totals.withColumn(
        "passes",
        (F.col("readable_files") >= min_files) & (F.col("page_count") >= min_pages),
    )
