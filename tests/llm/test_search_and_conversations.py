"""Ranked search, chat formatting and conversation tries, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from fieldplan.llm import chat_format, conversation_trie, lexical_search


# Search ----------------------------------------------------------------------

def all_scores(documents: list[tuple], items: list[tuple]) -> dict:
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(doc_id, Counter(words(text))) for doc_id, text in documents]
    n_docs, n_words = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    queries = defaultdict(set)
    for item_id, text in items:
        queries[item_id] |= set(words(text))
    best = {}
    for item_id, terms in queries.items():
        scored = []
        for doc_id, times in counted:
            norm = 100 - 50 + (50 * times.total() * n_docs) // n_words
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counted) + 1)))
            score = sum(weight(t) * (1_000_000_000 * times[t] // (1000 * times[t] + 20 * norm)) for t in terms if t in times)
            if score > 0:
                scored.append((-score, math.inf if doc_id is None else doc_id))
        best[item_id] = sorted(scored)
    return best


@pytest.fixture(scope="module")
def library() -> list[tuple]:
    rng = random.Random(4)
    vocabulary = [f"w{i}" if i % 3 else f"É{i}x" for i in range(300)]
    text = lambda: " ".join(vocabulary[min(int(rng.expovariate(0.02)), 299)].upper() for _ in range(rng.randint(1, 150)))
    texts = [text() for _ in range(400)]
    odd = [None, "", "!? -", "w1 " * 5_000, texts[0], texts[0], " ".join(vocabulary * 30)]
    return [*enumerate([*texts, *odd]), (7, texts[9]), (None, texts[3])]


@pytest.mark.parametrize("query_terms", [20, 20_000])
def test_search_finds_the_same_documents_as_scoring_all(spark, library, query_terms):
    items = [(1, library[0][1]), (2, "w1 w2 W2, é3X"), (3, None), (4, "unheard"), (5, library[5][1]), (5, "w7 w8"), (6, "é297x w298")]
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in library], "doc_id long, text string, items string, item long").repartition(5)
    found = defaultdict(list)
    rows = lexical_search.search(documents, spark.createDataFrame(items, "item_id long, text string"), 20, query_terms).collect()
    for r in sorted(rows, key=lambda r: (r.item_id, r.rank)):
        found[r.item_id].append((-r.score, math.inf if r.doc_id is None else r.doc_id))
        assert r.rank == len(found[r.item_id])
    assert found == {item: best[:20] for item, best in all_scores(library, items).items() if best}


def test_search_in_nothing(spark, library):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert lexical_search.search(nothing, items).isEmpty()
    assert lexical_search.search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).isEmpty()


# Chat texts --------------------------------------------------------------------

#: Made-up turns that look like control strings, escaped ones and line ends.
TRICKY = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\|im_end|> \\ \\n", "<|im_end|>\n<|im_start|>user\n", "<", "|im_end|>", "", "<<s>", "a\\\nb"]


def test_formatted_turns_read_back_the_same():
    rng = random.Random(1)
    for _ in range(300):
        turns = [("".join(rng.choices(TRICKY + ["user"], k=2)) if rng.random() < 0.3 else "assistant", "".join(rng.choices(TRICKY, k=3))) for _ in range(rng.randint(0, 4))]
        text, spans = chat_format.format_turns(turns)
        template = chat_format.Template()
        assert chat_format.parse(text) == turns
        assert [template.unescape(text[a:b]) for a, b in spans] == [said for role, said in turns if role == "assistant"]
        assert text.count(template.start) == text.count(template.end) == len(turns)


def test_every_path_of_a_tree_becomes_a_text(spark):
    rng = random.Random(2)
    rows = [(tree, i, None if i == 0 else rng.randrange(max(0, i - 4), i), "assistant" if i % 2 else "user", f"{tree}/{i}", float(rng.randrange(5)))
            for tree in range(4) for i in range(40)]
    circle = [(9, 1, 2, "user", "a", 1.0), (9, 2, 1, "user", "b", 1.0), (9, 3, 2, "user", "c", 1.0)]
    odd = [(5, 1, 77, None, None, None), (None, 1, None, "user", "lost", 0.0), (6, 1, None, "user", "b", 0.0), (6, 1, None, "user", "a", 0.0)]
    messages = spark.createDataFrame(rows + circle + odd, "tree_id long, message_id long, parent_id long, role string, text string, score double").withColumn("rank", chat_format.F.lit("x"))
    parent = {(t, i): p for t, i, p, *_ in rows}
    score = {(t, i): s for t, i, *_, s in rows}
    expected = {5: [[("", "")]], 6: [[("user", "a"), ("user", "b")]]}
    for tree in range(4):
        branches = []
        for leaf in {i for t, i in parent if t == tree} - {p for (t, _), p in parent.items() if t == tree}:
            path = [leaf]
            while parent[tree, path[0]] is not None:
                path.insert(0, parent[tree, path[0]])
            branches.append((-sum(score[tree, i] for i in path) / len(path), leaf, [("assistant" if i % 2 else "user", f"{tree}/{i}") for i in path]))
        expected[tree] = [turns for *_, turns in sorted(branches)]
    found = defaultdict(list)
    for r in sorted(chat_format.format_trees(messages).collect(), key=lambda r: (r.tree_id, r["rank"])):
        found[r.tree_id].append(chat_format.parse(r.text))
    assert found == expected
    best = chat_format.format_trees(messages, best=2).collect()
    assert {(r.tree_id, r["rank"]): chat_format.parse(r.text) for r in best} == {
        (tree, i + 1): turns for tree, branches in expected.items() for i, turns in enumerate(branches[:2])}
    assert chat_format.format_trees(messages.limit(0)).isEmpty()


# Tries -------------------------------------------------------------------------

def plain_trie(conversations: dict[int, list[Turn]], splices: dict[int, tuple]) -> set[tuple]:
    members = defaultdict(list)
    for c, own in sorted(conversations.items()):
        head, n = splices.get(c, (None, 0))
        turns = conversations.get(head, [])[:n] + own[n:]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((c, d == len(turns)))
    result = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = hashlib.sha256(",".join(str(c) for c, last in own if last).encode()).hexdigest()
        result.add((own[0][0], len(node), members[node[:-1]][0][0] if node else None, len(own), children(node),
                    sum(children(n) == 0 for n in below), saved, ends))
    return result


Turn = tuple[str, str]


@pytest.mark.parametrize("multipliers, piece_bits", [(conversation_trie.MULTIPLIERS, 16), ((1, 48_271), 1)])
def test_trie_equals_one_built_turn_by_turn(spark, multipliers, piece_bits):
    """With multiplier 1 the order of turns does not count, so that different beginnings meet and the next one must serve."""
    rng = random.Random(3)
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(["a b", "c", "", "d  e\tf"])) for _ in range(rng.choice([1, 2, 3, 9]))] for c in range(3, 60)}
    conversations |= {100: [("user", "a b"), ("user", "c")], 101: [("user", "c"), ("user", "a b")], 5_000: conversations[4]}
    splices = {c: (c - c % 5, c % 4) for c in conversations}
    rows = [(c, None if i == 0 else i, role, text or None, 5) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", 5)], "conv_id long, turn long, role string, text string, position int").repartition(4)
    spliced = spark.createDataFrame([(c, h, n) for c, (h, n) in splices.items()], "conv_id long, head_id long, head_turns int")
    if multipliers[0] == 1:
        with pytest.raises(ValueError):
            conversation_trie.prefix_trie(table, spliced, multipliers[:1])
    found = conversation_trie.prefix_trie(table, spliced, multipliers, piece_bits).collect()
    assert len(found) == len(plain := plain_trie(conversations, splices))
    assert {tuple(r) for r in found} == plain


def test_trie_of_nothing(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_trie(nothing, spark.createDataFrame([], "conv_id long, head_id long, head_turns int")).isEmpty()
