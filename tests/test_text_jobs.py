from riverbed.plans import text_jobs as tj
from riverbed.session import scratch_path
from tests.oracle import assert_same


def test_batch_word_count_matches_sql(spark, mid_dir, con):
    df = tj.batch_word_count_job(spark, mid_dir)
    assert_same(df, con, tj.BATCH_WORD_COUNT_SQL, ["word", "n"])


def test_word_freq_report_matches_sql(spark, mid_dir, con):
    assert_same(tj.word_freq_report_job(spark, mid_dir), con, tj.WORD_FREQ_REPORT_SQL, ["word", "freq", "line"])


def test_counted_text_write(spark, mid_dir, con):
    out = scratch_path(spark, "lines")
    df = tj.counted_text_write(tj.lines(spark, mid_dir), out)
    assert_same(df, con, tj.COUNTED_TEXT_WRITE_SQL, ["rows_written"])
    back = spark.read.text(out).groupBy("value").count()
    src = tj.lines(spark, mid_dir).groupBy("line").count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_top_words_matches_sql(spark, mid_dir, con):
    assert_same(tj.top_words_job(spark, mid_dir), con, tj.TOP_WORDS_SQL, ["rank", "word", "n"])


def test_text_comma_split_matches_sql(spark, mid_dir, con):
    assert_same(tj.text_comma_split_job(spark, mid_dir), con, tj.TEXT_COMMA_SPLIT_SQL, ["path", "line_no", "pos", "item"])


def test_word_rules_on_odd_rows(spark):
    # made-up lines covering accents, Chinese text, blanks and case
    rows = [("p", 1, "Café 北京 a_b there's"), ("p", 2, ""), ("p", 3, "   "), ("p", 4, "CAFÉ café")]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    got = {r.word: r.n for r in tj.word_count(df).collect()}
    assert got == {"caf": 3, "a_b": 1, "there": 1, "s": 1}


def test_comma_split_rules(spark):
    rows = [("p", 1, "a,,b,,"), ("p", 2, ",,,"), ("p", 3, ""), ("p", 4, "x"), ("p", 5, ",a")]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    got = sorted((r.line_no, r.pos, r.item) for r in tj.text_comma_split(df).collect())
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (3, 0, ""), (4, 0, "x"), (5, 0, ""), (5, 1, "a")]


def test_side_file_flags(spark, tmp_path):
    words = tmp_path / "words.txt"
    words.write_text(" Fen \n\nLI\nnever_in_text\n", encoding="utf-8")
    rows = [("p", 1, "fen li ran"), ("p", 2, "FEN")]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    got = sorted(tuple(r) for r in tj.flag_listed_words(df, str(words)).collect())
    assert got == [("fen", 2, True), ("li", 1, True), ("ran", 1, False)]


def test_resource_scoped_map_opens_once_per_task(spark, mid_dir):
    opens = spark.sparkContext.accumulator(0)
    closes = spark.sparkContext.accumulator(0)

    def open_fn():
        opens.add(1)
        return object()

    def close_fn(_):
        closes.add(1)

    src = tj.lines(spark, mid_dir).repartition(5)
    out = tj.resource_scoped_map(src, open_fn, lambda r, pdf: pdf, close_fn)
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
    assert opens.value == closes.value
    assert 0 < opens.value
