"""Pairing of bank movements and ledger entries, the work list and the roll-forward, on made-up rows."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from daybook import schemas
from daybook.operators import movements
from daybook.params import PERIOD_END
from tests.builders import at, feb, money
from tests.compare import assert_same_rows, data_dir, spark_rows

MARKS = PERIOD_END.balance_marks


def lines(spark, rows):
    """Statement lines from ``(line_id, account_id, day, description, amount)``."""
    made = [(i, acc, at(day, 8), text, money(amount), at(day, 23)) for i, acc, day, text, amount in rows]
    return spark.createDataFrame(made, schemas.STATEMENT_LINES)


def entries(spark, rows):
    """Ledger entries from ``(entry_id, account_id, day, direction, amount)``."""
    made = [
        (i, acc, at(day, 9), direction, money(amount), None, datetime(2026, 2, 1))
        for i, acc, day, direction, amount in rows
    ]
    return spark.createDataFrame(made, schemas.LEDGER)


def accounts(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.ACCOUNTS)


def test_equal_items_pair_in_key_order_and_leftovers_stay(spark):
    bank = lines(
        spark,
        [
            (1, 1, feb(2), "Saldo disponível", 500),
            (12, 1, feb(3), "Pix recebido", 10),
            (11, 1, feb(3), "Pix recebido", 10),
            (11, 1, feb(3), "Pix recebido", 10),
            (13, 1, feb(3), "Pix enviado", -10),
            (14, 1, feb(3), None, 10),
            (15, 1, feb(3), "tarifas PENDENTES do dia", -1),
            (16, 1, feb(4), "Pix recebido", None),
            (17, 9, feb(3), "Pix recebido", 10),
        ],
    )
    books = entries(
        spark,
        [
            (104, 1, feb(3), 1, 10),
            (102, 1, feb(3), 1, 10),
            (103, 1, feb(3), 1, 10),
            (103, 1, feb(3), 1, 10),
            (105, 1, feb(3), 0, 10),
            (106, 1, feb(4), 1, None),
            (107, 1, feb(1), 1, 10),
            (108, 1, feb(5), 1, 10),
            (109, 1, None, 1, 10),
            (110, 9, feb(3), 1, 10),
        ],
    )
    result = movements.ledger_bank_matching(books, bank, accounts(spark, (1, "A", "a")), MARKS)
    ten = Decimal("10.00")
    expected = [
        (1, feb(3), ten, 11, 102, "matched"),
        (1, feb(3), ten, 12, 103, "matched"),
        (1, feb(3), ten, None, 104, "ledger_only"),
        (1, feb(3), -ten, 13, 105, "matched"),
        (1, feb(4), None, 16, None, "bank_only"),
        (1, feb(4), None, None, 106, "ledger_only"),
    ]
    assert_same_rows(spark_rows(result)[1], expected, "pairs")


def test_landed_rows_need_no_removal_of_copies(spark):
    bank = lines(spark, [(1, 1, feb(3), "Pix recebido", 10), (2, 1, feb(3), "Pix recebido", 10)])
    books = entries(spark, [(7, 1, feb(3), 1, 10)])
    known = accounts(spark, (1, "A", "a"))
    both = [movements.ledger_bank_matching(books, bank, known, MARKS, unique=u) for u in (False, True)]
    assert_same_rows(spark_rows(both[0])[1], spark_rows(both[1])[1], "landed")


def test_pairing_shuffles_both_sides_once(spark):
    """Past the per-account statement days, one exchange serves copies, ranks and pairs."""
    source = data_dir("sf0.001")
    tables = {n: spark.read.schema(schemas.SOURCES[n]).parquet(f"{source}/{n}.parquet") for n in
              ("ledger", "statement_lines", "accounts")}
    result = movements.ledger_bank_matching(
        tables["ledger"], tables["statement_lines"], tables["accounts"], MARKS
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1
    above = plan[: plan.index("REPARTITION_BY_COL")]
    assert above.count("Exchange") == 1 and "Window" in above
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_worklist_counts_open_items_from_each_numbers_own_day(spark):
    report = spark.createDataFrame(
        [
            ("A", "one", feb(3), 4, "4", True),
            ("A", "other name", feb(3), 4, "4", True),
            ("B", "never", None, None, "mais que 2 meses.", True),
            ("C", "fine", feb(9), 0, "0", False),
            ("D", "nothing open", feb(1), 5, "5", True),
        ],
        schemas.REPORT,
    )
    pairs = spark.createDataFrame(
        [
            (1, feb(3), money(5), 1, None, "bank_only"),
            (1, feb(4), money(7), 2, None, "bank_only"),
            (2, feb(5), money(-3), None, 8, "ledger_only"),
            (2, feb(5), None, None, 9, "ledger_only"),
            (2, feb(6), money(4), 3, 10, "matched"),
            (3, date(2025, 11, 30), money(1), 4, None, "bank_only"),
            (3, date(2025, 12, 1), money(2), 5, None, "bank_only"),
            (4, feb(9), money(2), 6, None, "bank_only"),
        ],
        "account_id bigint, day date, amount decimal(18,2), line_id bigint, entry_id bigint, status string",
    )
    known = accounts(spark, (1, "A ", "one"), (2, "A", "apl of it"), (3, "B", "never"), (4, "C", "fine"), (5, "D", "n"))
    result = movements.reconciliation_worklist(report, pairs, known, date(2025, 12, 1))
    expected = [
        ("A", feb(3), 1, money(7), 2, money(-3), feb(4)),
        ("B", None, 1, money(2), 0, money(0), date(2025, 12, 1)),
        ("D", feb(1), 0, money(0), 0, money(0), None),
    ]
    assert_same_rows(spark_rows(result)[1], expected, "worklist")


def test_rollforward_explains_each_balance_by_the_movements_since_the_last(spark):
    bank = lines(
        spark,
        [
            (1, 1, feb(1), "Pix recebido", 99),
            (2, 1, feb(2), "Saldo disponível", 100),
            (3, 1, feb(2), "SALDO DISPONÍVEL  ", 110),
            (4, 1, feb(3), "Pix recebido", 5),
            (5, 1, feb(4), "Pix enviado", -2),
            (5, 1, feb(4), "Pix enviado", -2),
            (6, 1, feb(4), "Saldo disponível", 113),
            (7, 1, feb(5), "Saldo disponível", None),
            (8, 1, feb(5), "Pix recebido", None),
            (9, 1, feb(6), "Saldo disponivel", 500),
            (10, 1, feb(6), "Saldo disponível", 120),
            (11, 9, feb(6), "Saldo disponível", 1),
            (12, 9, feb(7), "Saldo disponível", 2),
        ],
    )
    result = movements.statement_rollforward(
        bank, accounts(spark, (1, "A", "a")), PERIOD_END.available_label, MARKS
    )
    expected = [
        (1, feb(4), feb(2), money(110), money(3), money(113), money(0), True),
        (1, feb(6), feb(4), money(113), money(0), money(120), money(7), False),
    ]
    assert_same_rows(spark_rows(result)[1], expected, "roll-forward")


def test_movements_and_gaps_add_up_to_the_change_of_balance(spark):
    source = data_dir("sf0.001")
    bank = spark.read.schema(schemas.STATEMENT_LINES).parquet(f"{source}/statement_lines.parquet")
    known = spark.read.schema(schemas.ACCOUNTS).parquet(f"{source}/accounts.parquet")
    rows = movements.statement_rollforward(bank, known, PERIOD_END.available_label, MARKS)
    sums = rows.groupBy("account_id").agg(
        (F.max_by("balance", "day") - F.min_by("previous_balance", "day")).alias("change"),
        F.sum(F.col("movements") + F.col("gap")).alias("explained"),
        F.count("*").alias("n"),
    )
    assert sums.where("change <> explained").count() == 0
    assert sums.where("n >= 5").count() > 0
