import string
import time

from pyspark.sql import functions as F

from stagecraft.functions import text as T
from stagecraft.plans import tweets as TW
from stagecraft.plans.tweet_analytics import word_frequency

# Log lines made up for the test: padding, emoji, pipes in the text, a blank
# line, an unbracketed timestamp and an unterminated last line.
LINES = [
    "[2024-03-01 08:00:00] | @ana_b | Nice bike! #ride\n",
    "   \n",
    "[2024-03-01 09:00:00] | @bo | a | b\n",
    "[2024-03-01 09:30:00] | @bo\n",
    "[2024-03-02 10:00:00] | @c.d | café_1 \U0001F600\n",
    "2024-03-02 11:00:00 | @e | x\n",
    "[2024-03-01 23:00:00] | @ana_b | Nice bike? @ride\n",
    "[2024-03-03 07:00:00] | @f | end",
    "[2024-03-04 07:00:00] | @g | crlf\r\n",
]

EXPECTED = {
    1: ("2024-03-01", "  ana_b ", " Nice bike   ride "),
    5: ("2024-03-02", "  c d ", " caf  1   "),
    6: ("024-03-02", "  e ", " x "),
    7: ("2024-03-01", "  ana_b ", " Nice bike   ride "),
    8: ("2024-03-03", "  f ", " end"),
    9: ("2024-03-04", "  g ", " crlf "),
}


def lines_df(spark):
    return spark.createDataFrame([("log.txt", i + 1, s) for i, s in enumerate(LINES)],
                                 "source_file string, line_no long, line string")


def test_extract_matches_hand_worked_rows(spark):
    got = {r.line_no: (r.date, r.username, r.tweet)
           for r in TW.tweets_from_lines(lines_df(spark)).collect()}
    assert got == EXPECTED


def test_quarantine_reasons(spark):
    got = {r.line_no: (r.reason, r.n_fields) for r in TW.quarantined_lines(lines_df(spark)).collect()}
    assert got == {2: ("blank", 1), 3: ("field_count", 4), 4: ("field_count", 2)}


def test_extract_is_narrow(spark, capsys):
    TW.tweets_from_lines(lines_df(spark)).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_invalid_calendar_dates_rejected(spark):
    df = spark.createDataFrame(
        [("f", 1, "[2026-02-30 10:00:00] | @a | x\n"), ("f", 2, "[2026-13-01 10:00:00] | @a | x\n"),
         ("f", 3, "[2026-2-01 10:00:00] | @a | x\n"), ("f", 4, "[2024-02-29 10:00:00] | @a | x\n")],
        "source_file string, line_no long, line string")
    valid = TW.valid_tweets(df).select("line_no").collect()
    assert [r.line_no for r in valid] == [4]
    rejected = TW.rejected_tweets(TW.tweets_from_lines(df)).filter(F.col("reason") == "invalid_date")
    assert rejected.count() == 3


def test_word_frequency_keeps_no_state_per_line(spark, capsys):
    # Tweets made up for the test.
    lines = spark.createDataFrame([
        ("f", 1, "[2026-01-01 00:00:00] | @ana | Ban ban BAN velg\n"),
        ("f", 2, "[2026-01-01 00:00:00] | @ana | ban\n"),
        ("f", 3, "[2026-01-01 00:00:00] | @budi | ban, velg\n")], "source_file string, line_no long, line string")
    words = word_frequency(lines)
    assert {tuple(r) for r in words.collect()} == {("ban", 5, 3, 2), ("velg", 2, 2, 2)}
    words.explain(True)
    aggregates = [x for x in capsys.readouterr().out.splitlines() if "Aggregate" in x]
    assert aggregates and not any("line_no" in x for x in aggregates)


def test_blanking_signs_costs_no_more_than_a_few_passes_over_the_text(spark):
    # Texts made up for the test.
    text = F.concat(F.repeat(F.lit("Rute batal, sepeda rusak! @toko #42 "), 3), F.col("id").cast("string"))
    rows = spark.range(0, 200_000, 1, 4).select(text.alias("text"))

    def seconds(c):
        taken = []
        for _ in range(3):
            start = time.perf_counter()
            rows.select(c).write.format("noop").mode("overwrite").save()
            taken.append(time.perf_counter() - start)
        return min(taken)

    assert seconds(T.sanitize_text("text")) < 4 * seconds(F.translate("text", " ,!@#", "     "))


def test_every_other_code_point_becomes_one_space(spark):
    points = [c for c in (*range(1, 0x3000), *range(0xFF00, 0x10000), 0x1F525, 0x1D7D8) if not 0xD800 <= c < 0xE000]
    text = "".join(map(chr, points))
    row = spark.createDataFrame([(text,)], "text string").select(T.sanitize_text("text"), T.sanitize_username("text")).first()
    plain = set(string.ascii_letters + string.digits)
    assert row[0] == "".join(c if c in plain else " " for c in text)
    assert row[1] == "".join(c if c in plain or c == "_" else " " for c in text)
