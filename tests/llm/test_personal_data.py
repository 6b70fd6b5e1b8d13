"""Personal data against plain patterns. All names, numbers and addresses are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from stratum.llm.personal_data import personal_data, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                or kind == "phone" and 10 <= len(digits) <= 15
            ):
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def test_spans_equal_plain_patterns(spark):
    rng = random.Random(9)
    parts = "a b9 _ % + - . @ @x.org a.b@c-d.e. @@ 1 0 255 256 .1 1.2.3.4 10.0.0.255 0010.2.3.4 é 漢字 😀 ( ) 4111111111111111".split()
    parts += [" ", " ", "\n", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+44 20 7946 0958", "0" * 14, "5500005555555559 "]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(4000)]
    # The plain patterns take quadratic time, so these stay short here.
    texts += [None, "", "a" * 3000, "1" * 3000, "1." * 2000, "a@" + "b." * 2000, "+1" + "(" * 2000, "x@y.z " * 500]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    for r in frame.select("i", personal_data(F.col("t")).alias("s")).collect():
        got = [(s.start, s["rank"], s.end, s.kind) for s in r.s if s.kind in PATTERNS]
        assert got == plain(texts[r.i]), texts[r.i][:200]


def test_checks_and_context_of_further_kinds(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB83 WEST 1234 5698 7654 32.", "Her SSN: 078-05-1120", "part 078-05-1120"]
    texts += ["Mail ann@example.org or call +1 555 010 9999!"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("s", personal_data(F.col("t")))
    rows = frame.select("s", redact(F.col("t"), F.col("s")).alias("clean")).collect()
    assert [[(s.kind, s.score) for s in r.s] for r in rows] == [[("iban", 1.0)], [], [("ssn", 0.6)], [], [("email", 1.1), ("phone", 0.9)]]
    assert rows[0].clean == "IBAN [IBAN]." and rows[3].clean == texts[3] and rows[4].clean == "Mail [EMAIL] or call [PHONE]!"


def test_lists_share_their_context(spark):
    numbers = [f"{n}-05-1120" for n in range(101, 121)]
    many = ", ".join(numbers[:-1]) + " and " + numbers[-1]
    far = " and nothing but other things in many more words here "
    want = {
        "SSN: 078-05-1120, 219-09-9999": "SSN: [SSN], [SSN]",
        "078-05-1120 is my social security number": "[SSN] is my social security number",
        f"SSNs: {many}": "SSNs: " + "[SSN], " * 18 + "[SSN] and [SSN]",
        f"{many} (SSN)": "[SSN], " * 18 + "[SSN] and [SSN] (SSN)",
        "SSN of Ann 078-05-1120, of her son 219-09-9999": "SSN of Ann [SSN], of her son [SSN]",
        f"SSN 078-05-1120{far}219-09-9999": f"SSN [SSN]{far}219-09-9999",
        many: many,
    }
    frame = spark.createDataFrame([(t,) for t in want], "t string")
    assert {r.t: r.clean for r in frame.select("t", redact(F.col("t"), personal_data(F.col("t"))).alias("clean")).collect()} == want


def test_very_long_texts(spark):
    texts = ["a" * 500_000, "1" * 500_000, "a@" + "b." * 100_000, "+1" + "(" * 500_000, "10.1.1.1 " * 10_000]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select(personal_data(F.col("t")).alias("s"))
    assert [len(r.s) for r in frame.collect()] == [0, 0, 1, 0, 10_000]
