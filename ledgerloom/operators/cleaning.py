"""Cleaning the four raw sheet layouts into ledgers.

Every cleaner takes raw sheet rows (any number of batches), keeps the current upload of
each batch and source, and returns ``batch_id, row_no, txn_date, name, amount`` (plus
``pay_method`` and ``account`` for closings). Forward fills run per upload in row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import WS, is_fraction, parse_amount, parse_sheet_date, strip_ws, truncated_sum
from ..sources import sheets as sh
from .ordered import last_above

MONEY = "decimal(18,2)"

# Closing accounts that are receivables, not money expected now, and the method text
# of pharmacy sales; reconciliation leaves these closing lines out.
EXCLUDED_ACCOUNTS = ("2. Piutang BPJS", "PIUTANG OBAT & BHP")
EXCLUDED_METHOD_TEXT = "Penjualan Apotek"
PLACEHOLDER_NAME = "x"

# Cash-book descriptions naming a patient contain one of these (any case).
_KEYWORD_RE = "(?i)(a/n|Rajal Kebidanan|Rajal IGD|Poli Anak|Rajal DVE|Vaksin)"
_KEYWORD_CUT_RE = f"(?i)(?:a/n\\.?|Rajal Kebidanan|Rajal IGD|Poli Anak|Rajal DVE|Vaksin)[{WS}]*"
# Leading service words and titles cut repeatedly from the start of the remaining text.
_AK_PREFIX_RE = (
    "(?i)^(?:"
    f"Ranap Naik Kelas[{WS}]*|"
    f"laboratorium[{WS}]*|"
    f"Imunisasi[{WS}]*|"
    f"Ranap Umum[{WS}]*|"
    f"Poli Bedah[{WS}]*|"
    f"Poli Kulit[{WS}]*|"
    f"a[{WS}]*/[{WS}]*n\\.?[{WS}]*|"
    f"ny\\.?(?=[{WS}]|[A-Z]|$)[{WS}]*|"
    f"tn\\.?(?=[{WS}]|[A-Z]|$)[{WS}]*|"
    f"an\\.?(?=[{WS}])[{WS}]*"
    ")+")
# One title cut from a closing name; baby names ("By. ...") keep theirs.
_CL_BABY_RE = f"(?i)^by\\.[{WS}]+"
_CL_TITLE_RE = f"(?i)^(ny\\.|an\\.|tn\\.|nn\\.)[{WS}]*"


def width_problems(rows: DataFrame) -> DataFrame:
    """Current TO and TF uploads whose width differs from the layout."""
    rows = rows.where(F.col("source").isin(*sh.EXPECTED_WIDTH))
    expected = F.lit(None).cast("int")
    for src, w in sh.EXPECTED_WIDTH.items():
        expected = F.when(F.col("source") == src, F.lit(w)).otherwise(expected)
    return (sh.current_uploads(rows).withColumn("expected", expected)
            .where(F.col("width") != F.col("expected"))
            .join(rows.select(*sh.UPLOAD, "sheet").distinct(), sh.UPLOAD)
            .select("batch_id", "source", "upload_id", "sheet", "width", "expected"))


def _right_width(source: str, on_bad_width: str) -> Column:
    """True for rows of sheets with the layout's width. With 'raise', any other sheet stops the job
    that reads it, with the sheet's name."""
    right = F.col("width") == sh.EXPECTED_WIDTH[source]
    if on_bad_width != "raise":
        return right
    return F.when(right, True).otherwise(F.raise_error(F.format_string(
        f"{source} sheet %s/%s has %d columns, not {sh.EXPECTED_WIDTH[source]}", "batch_id", "sheet", "width")).cast("boolean"))


# The account of closings whose sheet has no account column.
NO_ACCOUNT = "UNKNOWN"
CLEANING_COLUMNS = ["sheet", "cells"]


def landed(rows: DataFrame) -> DataFrame:
    """Current rows (the columns cleaning needs) with their sheet shape; the cleaners
    accept these directly, so a job cleaning all four sources can compute them once."""
    return sh.current_rows(rows, CLEANING_COLUMNS)


def _prepared(rows: DataFrame, source: str) -> DataFrame:
    """Current rows of one source with their sheet shape."""
    rows = rows.where(F.col("source") == source)
    return rows if "last_row" in rows.columns else landed(rows)


def cashbook_name(text: Column) -> Column:
    """Patient name inside a cash-book description, after keywords are cut."""
    return strip_ws(F.regexp_replace(strip_ws(text), _AK_PREFIX_RE, ""))


def patient_of(text: Column) -> Column:
    """Patient name of a cash-book line, null where its description names none."""
    cut = F.when(text.rlike(_KEYWORD_RE), strip_ws(F.regexp_replace(text, _KEYWORD_CUT_RE, "")))
    return F.transform(F.array(cut), lambda rest: F.when(rest != "", cashbook_name(rest)))[0]


def _sheet_lines(rows: DataFrame) -> DataFrame:
    """The cells that ledgers are made of, from current rows of any sources with their sheet shape.

    Cashier and transfer sheets have fixed columns; those of closings and cash books are found by the
    names in the sheet's first row, and sheets without one are left out. All sources share one pass over
    the rows, dealt out and sorted by sheet once.
    """
    source, titles = F.col("source"), sh.promoted_names(F.col("cells"), F.col("width"))
    named = lambda title: sh.header_position(titles, title)
    places = lambda *at: F.struct(*[(F.lit(p) if isinstance(p, int) else p).cast("int").alias(name) for name, p in
                                    zip(("p_date", "p_name", "p_method", "p_account", "p_amount"), at)])
    found = F.when(F.col("row_no") == 1, F.when(source == "CL", places(
        named("Tanggal"), named("Nama Pasien"), named("Jenis/Cara Bayar"), named("Akun Closing"), 6))
        .when(source == "AK", places(named("Tanggal Transaksi"), named("KETERANGAN"), -1, -1, 5)))
    fixed = F.when(source == "TO", places(0, 2, -1, -1, 9)).when(source == "TF", places(1, 2, -1, -1, -1))
    placed = rows.withColumn("at", F.coalesce(fixed, last_above(found, sh.UPLOAD, "row_no")))
    data = placed.where(F.col("at").isNotNull() & sh.in_data_range(source, F.col("row_no"), F.col("last_row"))).select("*", "at.*")
    date_text, text, amount_text = (sh.cell(F.col(place)) for place in ("p_date", "p_name", "p_amount"))
    used = (source != "AK") | date_text.isNotNull() | text.isNotNull() | amount_text.isNotNull()
    return data.where(used).select(
        *sh.UPLOAD, "row_no", parse_sheet_date(date_text).alias("txn_date"),
        F.when(source == "CL", strip_closing_title(text)).when(source == "AK", patient_of(text)).otherwise(text).alias("name"),
        sh.cell(F.col("p_method")).alias("pay_method"),
        F.when((source == "CL") & (F.col("p_account") < 0), NO_ACCOUNT).otherwise(sh.cell(F.col("p_account"))).alias("account"),
        amount_text.alias("amount_text"), ((source == "AK") & is_fraction(amount_text)).alias("fractional"),
        F.when(source == "TF", truncated_sum([sh.cell(i) for i in range(3, 10)], MONEY)).alias("summed"))


def strip_closing_title(name: Column) -> Column:
    return F.when(name.rlike(_CL_BABY_RE), name).otherwise(F.regexp_replace(name, _CL_TITLE_RE, ""))


def _ledger(rows: DataFrame, *extra: str) -> DataFrame:
    """The cleaned lines of current rows of any sources: blank dates carried down (closings: every blank
    cell), names cut out, and lines that are no patient's money dropped. ``extra`` columns of the upload are kept."""
    source, name = F.col("source"), F.col("name")
    above = {c: last_above(c, sh.UPLOAD, "row_no") for c in ("txn_date", "name", "pay_method", "account", "amount_text")}
    refused = F.max("fractional").over(Window.partitionBy(*sh.UPLOAD))
    filled = _sheet_lines(rows).withColumns({f"last_{c}": value for c, value in above.items()} | {"refused": refused}).withColumns(
        {"txn_date": F.when(source == "AK", F.col("txn_date")).otherwise(F.col("last_txn_date"))}
        | {c: F.when(source == "CL", F.col(f"last_{c}")).otherwise(F.col(c)) for c in above if c != "txn_date"})
    expected = ~name.eqNullSafe(F.lit(PLACEHOLDER_NAME)) & ~F.coalesce(F.col("pay_method").contains(EXCLUDED_METHOD_TEXT), F.lit(False))
    for account in EXCLUDED_ACCOUNTS:
        expected = expected & ~F.col("account").eqNullSafe(F.lit(account))
    keep = (F.when(source == "CL", expected).when(source == "AK", ~F.col("refused") & name.isNotNull())
            .when(source == "TO", name.isNotNull() & F.col("amount_text").isNotNull()).otherwise(True))
    amount = F.when(source == "TF", F.col("summed")).otherwise(parse_amount(F.col("amount_text"), MONEY))
    return filled.where(keep).select(*extra, "batch_id", "source", "row_no", "txn_date", "name", amount.alias("amount"), "pay_method", "account")


LINE = ["batch_id", "row_no", "txn_date", "name", "amount"]


def clean_cashier(rows: DataFrame, on_bad_width: str = "skip") -> DataFrame:
    """Cashier (TO) sheets: date in column 0 carried down, name in 2, total in 9.

    Rows without a name or total are dropped after the date fill. Sheets that are not
    10 columns wide give no rows; with ``on_bad_width='raise'`` they stop the job.
    """
    return _ledger(_prepared(rows, "TO").where(_right_width("TO", on_bad_width))).select(*LINE)


def clean_transfers(rows: DataFrame, on_bad_width: str = "skip") -> DataFrame:
    """Transfer (TF) sheets: seven department amounts summed and truncated, date in
    column 1 carried down, name in 2. Blank rows stay, with amount 0."""
    return _ledger(_prepared(rows, "TF").where(_right_width("TF", on_bad_width))).select(*LINE)


def clean_closings(rows: DataFrame) -> DataFrame:
    """Closing (CL) sheets: columns found by header name, every blank cell filled from
    above, one title cut from the name, then receivables, pharmacy sales and placeholder
    names dropped. The fill runs before the filters, so a blank amount inherits the one
    above even when that row is dropped later. Sheets without an account column get ``UNKNOWN``."""
    return _ledger(_prepared(rows, "CL")).select(*LINE[:4], "pay_method", "account", "amount")


def fractional_cashbook_uploads(rows: DataFrame) -> DataFrame:
    """Cash-book uploads holding an amount with a fraction, which cannot be cleaned."""
    return (_sheet_lines(_prepared(rows, "AK")).where("fractional")
            .groupBy(*sh.UPLOAD).agg(F.count(F.lit(1)).alias("fractional_rows")))


def clean_cashbook(rows: DataFrame) -> DataFrame:
    """Cash-book (AK) sheets: patient lines found by keywords, the name cut out of the
    description. Uploads with a fractional amount give no rows (see
    ``fractional_cashbook_uploads``)."""
    return _ledger(_prepared(rows, "AK")).select(*LINE)


def sheet_ledgers(rows: DataFrame, *extra: str) -> DataFrame:
    """The four cleaned ledgers in one ledger-shaped DataFrame, with ``source``. Rows are read and
    sorted once for all of them. With ``upload_id`` as ``extra``, lines tell their upload."""
    current = rows if "last_row" in rows.columns else landed(rows)
    right_width = F.lit(True)
    for source in sh.EXPECTED_WIDTH:
        right_width = right_width & ((F.col("source") != source) | _right_width(source, "skip"))
    return _ledger(current.where(F.col("source").isin(*sh.DATA_ROWS) & right_width), *extra)
