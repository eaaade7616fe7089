"""Very long strings without spaces, such as embedded images, are searched in linear time."""

import random
import re
import time

from pyspark.sql import functions as F

from changeflow.llm import personal_data, secrets

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}


def test_addresses_equal_those_of_the_plain_patterns():
    made_up = random.Random(3)
    for _ in range(3000):
        text = "".join(made_up.choice("a1.@% -x") for _ in range(40))
        for kind, plain in PLAIN.items():
            pattern, check = personal_data.PATTERNS[kind]
            found = [m.span() for m in pattern.finditer(text) if m[1] and check(m[0])]
            assert found == [m.span() for m in re.finditer(plain, text) if check(m[0])], text


def test_long_strings_take_seconds(spark):
    digits, letters = "7" * 1_000_000, "a" * 1_000_000
    began = time.time()
    assert not any(c[4] for c in personal_data.candidates(digits))  # none that is certain
    assert [c[0] for c in personal_data.candidates(f"{letters} me@mail.example")] == [1_000_001]
    assert time.time() - began < 20
    made_up = random.Random(5)  # a made-up key behind a long run of three characters
    key = "".join(made_up.choice("ABCDEFGHJKLMNPQRSTUVWXYZ23456789abcdefghijkmnpqrstuvwxyz") for _ in range(40))
    docs = spark.createDataFrame([(1, "xy1" * 60_000 + "/" + key)], "doc_id long, text string")
    began = time.time()
    found = secrets.find_secrets(docs).select(F.expr("secret_spans.kind")).first()[0]
    assert found == ["entropy"]
    assert time.time() - began < 60
