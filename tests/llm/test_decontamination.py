"""Search for benchmark items against an alignment of every document with every item."""

import random

from joinery.llm.align import least_edits
from joinery.llm.decontamination import Q, Items, find_items, remove_contaminated


def test_finds_items_within_their_edits(spark):
    rng = random.Random(8)
    def text(n):
        return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 7))) for _ in range(n))
    items = [(i, text(rng.choice([3, 12, 40]))) for i in range(30)] + [(90, None), (91, "short")]
    docs = []
    for i in range(200):
        words = text(rng.randrange(1, 80))
        if i % 2:
            item = list(rng.choice(items[:30])[1])
            for _ in range(rng.randrange(8)):
                item[rng.randrange(len(item))] = rng.choice(["", "z", "zz"])
            words = words + rng.choice([" ", "\n"]) + "".join(c.upper() if c.isascii() else c for c in "".join(item)).replace(" ", rng.choice([" ", "  ", "\n"])) + " " + words
        docs.append((i, words, 1))
    docs += [(500, None, 1), (501, "", 1), (None, items[3][1] * 3000, 1), (7, docs[7][1], 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, edits int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    index, wanted = Items.of(items[:30]), {}
    for i, words, _ in docs[:200]:
        for k in range(30):
            distance = least_edits(index.texts[k], "".join(c.lower() if c.isascii() else c for c in " ".join(words.split())), int(index.edits[k]))
            if distance is not None and len(index.texts[k]) >= Q:
                wanted[i, items[k][0]] = distance
    got = {(r[0], r[2]): r.edits for r in find_items(table, benchmark).collect() if r[0] < 200}
    assert got == wanted and len(got) > 40
    kept = remove_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({d[0] for d in docs if d[0] is not None} - {i for i, _ in wanted})
    assert remove_contaminated(table.limit(0), benchmark).count() == 0
    assert find_items(table, benchmark.limit(0)).count() == 0


def test_a_changed_letter_is_one_edit_in_any_script(spark):
    item = "Сколько рек впадает в озеро Байкал и сколько из него вытекает? 一二三四五六七八九十 🌊🌊"
    changed = item.replace("рек", "рук").replace("九", "八").replace("🌊🌊", "🌊🌍")
    docs = spark.createDataFrame([(1, f"Вопрос:  {changed} Ответ"), (2, f"é{item}é"), (3, item[:40])], "doc_id long, text string")
    found = find_items(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert sorted((r[0], r.item_id, r.edits) for r in found) == [(1, 5, 3), (2, 5, 0)]
