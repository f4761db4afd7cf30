import random

import pytest

from pingreport.llm.secrets import ENCODINGS, find_secrets, known_spans, least_evidence, word_p_value


def spans(spark, rows, **options):
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(df, **options).collect()}


def test_known_shapes():
    # Made-up credentials for the test.
    text = "é PassWord = 'abc123' api-key:abcdefgh apikey:abcdefgh token=ab secret=token:abcdefg AKIA" + "A" * 16 + " AKIA123 " + "0f" * 12
    found = [(kind, text[a:b]) for a, kind, b in known_spans(text)]
    assert found == [(0, "PassWord = 'abc123"), (0, "apikey:abcdefgh"), (1, "AKIA" + "A" * 16), (2, "0f" * 12)]
    assert known_spans("paſſword=abcdefgh") == []


def test_random_strings_stand_out(spark):
    rng = random.Random(5)
    key = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(44))  # made up for the test
    word = "Donaudampfschifffahrtsgesellschaftskapitaen"
    rows = [(1, f"x {key} y", None), (2, f"{word} {word}", None), (3, None, None), (4, "", None), (5, "xy" * 30, None)]
    assert spans(spark, rows) == {1: [("random", 2, 46)], 2: [], 3: [], 4: [], 5: []}
    assert spans(spark, []) == {}


def test_value_after_a_name_is_found(spark):
    # Made-up keys for the test.
    rng = random.Random(7)
    key = "".join(rng.choice(ENCODINGS[-1][:-2]) for _ in range(40))
    code = "".join(rng.choice(ENCODINGS[1]) for _ in range(32))
    rows = [(1, f"AWS_SECRET_ACCESS_KEY={key} x", None), (2, f"id={code}==", None), (3, "THE_NAME_OF_A_LONG_SETTING=the_value_of_a_long_setting", None)]
    assert spans(spark, rows) == {1: [("random", 22, 62)], 2: [("random", 3, 37)], 3: []}


@pytest.mark.parametrize("length", [32, 40])
@pytest.mark.parametrize("symbols", ENCODINGS)
def test_random_strings_of_every_encoding(symbols, length):
    rng = random.Random(length)
    p = [word_p_value("".join(rng.choice(symbols) for _ in range(length))) for _ in range(300)]
    assert sum(x < 0.001 for x in p) >= 0.95 * len(p)


def test_joined_words_and_numbers_are_ordinary():
    for text in ("internationalization2024", "chapter12section4paragraph3", "DONAUDAMPFSCHIFFFAHRT", "20240115103000123456", "REPORT20240115FINALVERSION2", "MMXMMMVMXMMMMMMMMMMMMMMM", "data1data2data3data4data5"):
        assert word_p_value(text) > 0.1


def test_p_value_falls_with_length():
    rng = random.Random(6)
    p = [word_p_value("".join(rng.choice("ABCDEFGHabcdefgh01234567+/ijklmnopqrstuvwxyzIJKLMNOPQRSTUVWXYZ89") for _ in range(n))) for n in (20, 60, 180)]
    assert p[0] > p[1] > p[2]
    assert word_p_value("abcdefghijklmnopqrstuvwxyzABCDEF") == 1


def test_false_discovery_threshold():
    assert least_evidence({40: 10, 0: 90}, 0.01) == 40
    assert least_evidence({20: 1, 0: 999}, 0.01) is None
    assert least_evidence({}, 0.01) is None
