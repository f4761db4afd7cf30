import random

import pytest

from pingreport.llm.line_dedup import drop_repeated_lines


def brute_force(rows, min_words):
    """Text left and runs deleted, from comparing every run of lines with every earlier place."""
    texts = [[(i, line) for i, line in enumerate(t.split("\n")) if line.split()] for _, t in rows]
    order = sorted(range(len(rows)), key=lambda r: (rows[r][0], r))
    seen, gone = set(), [set() for _ in rows]
    for r in order:
        lines = [line for _, line in texts[r]]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if sum(len(x.split()) for x in run) >= min_words:
                    if run in seen:
                        gone[r].update(range(a, b))
                    seen.add(run)
    out = []
    for r, (key, text) in enumerate(rows):
        at, runs = [texts[r][i][0] for i in sorted(gone[r])], []
        for i, line_no in zip(sorted(gone[r]), at):
            if i - 1 in gone[r]:
                runs[-1][1] = line_no + 1
            else:
                runs.append([line_no, line_no + 1])
        kept = [x for i, x in enumerate(text.split("\n")) if not any(a <= i < b for a, b in runs)]
        out.append((key, "\n".join(kept), tuple(map(tuple, runs))))
    return sorted(out)


@pytest.mark.parametrize("min_words", [1, 7])
def test_matches_brute_force(spark, min_words):
    rng = random.Random(min_words)
    lines = ["", " ", "a", "b b", "c c c", "d d d d", "e e e e e e e e"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 9)))) for i in range(60)]
    rows += [(100 + i, "\n".join(f"w{j}" for j in range(i, 20))) for i in range(3)]
    df = spark.createDataFrame([(t, i) for i, t in rows], "text string, doc_id long").repartition(3)
    got = drop_repeated_lines(df, min_words).collect()
    assert sorted((r.doc.doc_id, r.kept, tuple((x.start, x.end) for x in r.removed)) for r in got) == brute_force(rows, min_words)
    assert {r.doc.doc_id: r.n_lines for r in got} == {i: t.count("\n") + 1 for i, t in rows}


def test_nulls_repeated_rows_and_clashing_columns(spark):
    line = "one two three four five"
    df = spark.createDataFrame([(None, line, 1), (3, line, 2), (3, line, 3), (4, None, 4), (5, "", 5)], "doc_id long, text string, removed int")
    got = sorted(((r.doc.doc_id, r.kept, r.n_lines, len(r.removed)) for r in drop_repeated_lines(df, 5).collect()), key=repr)
    assert got == sorted([(None, "", 1, 1), (3, line, 1, 0), (3, "", 1, 1), (4, None, 0, 0), (5, "", 1, 0)], key=repr)
    assert drop_repeated_lines(df.limit(0)).collect() == []


def test_single_repeated_lines_go_by_default(spark):
    rows = [(i, f"Text number{i} begins here.\nAll rights reserved.\nYes.\nText number{i} ends here.\nRead more about this and other topics below.") for i in range(3)]
    got = {r.doc.doc_id: r.kept for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: rows[0][1], **{i: f"Text number{i} begins here.\nText number{i} ends here." for i in (1, 2)}}


def test_short_lines_stay_between_others(spark):
    rows = [(i, f"Question number{i} was asked.\nYes.\nAnswer number{i} was given.") for i in range(3)]
    assert {r.doc.doc_id: r.kept for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == dict(rows)
