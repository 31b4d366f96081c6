"""The manifest and its proofs, compared with a tree built node by node in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from adrank.llm import merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, tree string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    doc_id, _, lang, source, n_chars = row[:5]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def climb(level: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The top over ``level``, and per node the siblings before and after it on its way up."""
    ways, places = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, p in enumerate(places):
            run = p - p % 3
            ways[i].append((level[run:p], level[p + 1 : run + 3]))
            places[i] = p // 3
        level = [digest(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], ways


def expected(rows: list[tuple]) -> dict[int, tuple]:
    of_source = {}
    for row in sorted(rows):
        of_source.setdefault(row[3], []).append(row)
    order = sorted(of_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([leaf(row, row[1]) for row in of_source[s]]) for s in order]
    root, above = climb([top for top, _ in trees])
    found = {}
    for source, (subroot, ways), rest in zip(order, trees, above):
        for row, way in zip(of_source[source], ways):
            folded = leaf(row, row[5])
            for before, after in way + rest:
                folded = digest(*before, folded, *after)
            proof = digest(*[h for before, after in way + rest for h in before + after])
            found[row[0]] = (leaf(row, row[1]), subroot, root, proof, folded, folded == root)
    return found


def manifest(spark, rows: list[tuple]) -> dict[int, tuple]:
    found = merkle_manifest.verified(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    return {row[0]: tuple(row)[1:] for row in found}


def test_proofs_match_a_tree_built_in_plain_python(spark):
    # One source needs more than one stretch of levels; the others have one, three and four documents.
    sources = {0: "b", 1: None, 2: "", 3: "é", 4: "é", 5: "é", 6: "B", 7: "B", 8: "B", 9: "B"}
    texts = {1: None, 2: "", 3: "line\nline\n", 4: "漢字 😀", 6: "long " * 50_000}
    rows = []
    for i in range(1000):
        text = texts.get(i, f"text {i}")
        # Every seventh text arrives changed, one arrives as null and one null as empty.
        received = {1: "", 2: None}.get(i, text if i % 7 else f"{text}!")
        rows.append((i * 3 - 5, text, ("en", None)[i % 2], sources.get(i, "a"), (i, None)[i % 3 == 0], received, "extra"))
    want = expected(rows)
    assert manifest(spark, rows) == want
    assert {row[0] for row in rows if want[row[0]][-1]} == {row[0] for row in rows if row[1] == row[5]}


def test_repeated_rows_single_documents_and_empty_tables(spark):
    only = (7, "text", "en", None, 4, "text", "extra")
    assert manifest(spark, [only]) == expected([only])
    docs = spark.createDataFrame([only, only, (7, "other", "en", None, 5, "other", "extra")], SCHEMA)
    rows = merkle_manifest.verified(docs).collect()
    assert len(rows) == 3 and all(r.verified for r in rows) and len({r.leaf for r in rows}) == 2
    assert merkle_manifest.verified(docs.filter(F.lit(False))).collect() == []
