"""Personal data against a plain search with Python's regular expressions."""

import hashlib
import os
import re
import time

import pytest

from cartoflow.llm.personal_data import find_personal_data, personal_data_in_documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                  "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if ok:
                out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(out))


#: Texts made up for the test; the numbers belong to nobody.
ODD = [
    None, "", " ", "a@b.cd%x@y.zz .@d.e a@b", "mail me: x.y+z@mail-1.example.com.", "1.2.3.4.5.6.7.8 0001.2.3.4 256.1.1.1",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "4111  1111 1111 1111", "+1 (988) 555-2485.", "++49 30 1234567 - 8 (",
    "é" * 50 + " 5500005555555559 ü@x.de", "7" * 30000, "a" * 30000, "a." * 8000 + "@" + "b." * 8000 + "c", "1 " * 20000,
    "1." * 20000, "+1" + " (" * 9000, "𝔘 1.1.1.1 𝔘 2.2.2.2", "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1\n4111111111111111",
]


def test_spans_equal_a_plain_search(spark):
    rows = [(i, t) for i, t in enumerate(ODD + ODD[:5])]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    for row in found.collect():
        got = ",".join(f"{s.kind}:{s.start}:{s.end}" for s in row.personal_data if s.kind in PLAIN)
        assert got == plain_spans(row.text), row.doc_id
        assert all(row.text[s.start:s.end] == s.value for s in row.personal_data)


def test_account_numbers_and_context(spark):
    texts = ["pay to iban GB82 WEST 1234 5698 7654 32 now", "GB83WEST12345698765432", "ssn: 123-45-6789", "part 123-45-6789"]
    found = find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [[s.kind for s in r.personal_data] for r in found] == [["iban"], [], ["ssn"], []]


def test_account_numbers_before_words_and_context_on_both_sides(spark):
    # Made up for the test; the numbers belong to nobody.
    iban = "GB82WEST12345698765432"
    many = ", ".join(f"123-45-{i}" for i in range(1000, 1030))
    texts = {f"{iban} Please": [iban], "GB82 WEST 1234 5698 7654 32 BIC": ["GB82 WEST 1234 5698 7654 32"],
             "NO93 8601 1117 947 A": ["NO93 8601 1117 947"], "SSN: 123-45-6789, 987-65-4321": ["123-45-6789", "987-65-4321"],
             "123-45-6789 (SSN)": ["123-45-6789"], f"SSN: {many}": many.split(", "), f"{many} (SSN)": many.split(", "),
             "part 123-45-6789, 987-65-4321 in stock": [], f"SSN {'of no one ' * 5} 123-45-6789": []}
    found = find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: [s.value for s in r.personal_data] for r in found} == texts


def test_many_matches_in_one_text(spark):
    log = "\n".join(f"10.{i // 250}.{i % 250}.7 GET" for i in range(40_000))
    start = time.time()
    row = find_personal_data(spark.createDataFrame([(log,)], "text string")).first()
    assert ",".join(f"{s.kind}:{s.start}:{s.end}" for s in row.personal_data) == plain_spans(log)
    assert time.time() - start < 60


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = sorted((str(r.doc_id), hashlib.sha256(plain_spans(r.text).encode()).hexdigest()) for r in texts)
    assert sorted((str(r.doc_id), r.base_sha256) for r in personal_data_in_documents(spark, folder).collect()) == want
