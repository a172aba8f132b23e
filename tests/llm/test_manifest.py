"""The dataset manifest against a tree built in plain Python; all documents are made up here."""

from __future__ import annotations

import hashlib

from gridlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, tree string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
        levels.append(nodes)
    return levels


def siblings(levels: list[list[str]], i: int) -> list[tuple[str, str]]:
    out = []
    for nodes in levels[:-1]:
        start = i - i % 3
        out.append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 3])))
        i //= 3
    return out


def expected(rows: list[tuple]) -> list[tuple]:
    sources: dict = {}
    for doc_id, source, lang, n_chars, text, received, _ in rows:
        head = "".join(map(field, (doc_id, source, lang, n_chars)))
        sources.setdefault(source, []).append(
            (doc_id is not None, doc_id or 0, sha(head + field(text)), sha(head + field(received))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf for _, _, leaf, _ in sorted(sources[s])]) for s in names]
    top = tree([t[-1][0] for t in trees])
    out = []
    for k, name in enumerate(names):
        for i, (known, doc_id, leaf, copy) in enumerate(sorted(sources[name])):
            path = siblings(trees[k], i) + siblings(top, k)
            for left, right in path:
                copy = sha(left + copy + right)
            out.append((doc_id if known else None, leaf, trees[k][-1][0], top[-1][0],
                        sha("".join(a + b for a, b in path)), copy, copy == top[-1][0]))
    return out


def same(got: list, want: list) -> bool:
    return sorted(map(str, want)) == sorted(str(tuple(r)[:7]) for r in got)


def test_proofs_match_a_plain_tree(spark):
    rows = [(i * 7 - 9000, "hot", "en", i, f"text {i}", f"text {i}" if i % 5 else "changed", "x")
            for i in range(2300)]
    rows += [(1, None, None, None, None, None, "x"), (1, "", "en", 0, "", None, "x"),
             (2**63 - 1, "é", "en", 1, "a", "a", "x"), (-2**63, "é", "en", 1, "a", "a", "x")]
    rows += [(5, "again", "en", 1, "b", "b", "x")] * 2200 + [(5, "again", "en", 1, t, "b", "x") for t in "abc"]
    rows += [(None, "again", "en", i, "no id", "no id", "x") for i in range(4)]
    rows += [(64 * i, "again", "en", 1, "b", "b", "x") for i in range(3)]
    documents = spark.createDataFrame(rows, SCHEMA)
    assert same(manifest.verify_copies(documents.repartition(5), "received").collect(), expected(rows))


def test_small_and_empty_tables(spark):
    rows = [(3, "web", "en", 1, "a\nb", "ab", None)]
    one = manifest.verify_copies(spark.createDataFrame(rows, SCHEMA), "received").collect()
    assert same(one, expected(rows)) and one[0].root == one[0].leaf and not one[0].verified
    assert manifest.verify_copies(spark.createDataFrame([], SCHEMA)).collect() == []
