"""Recurring line templates go; copied documents and short lines stay."""

from __future__ import annotations

import random

from riskfold.llm import templates


def test_drops_templates_only(spark):
    # invented prose and boilerplate
    own = ["a red fox went over the hill", "we ate all of the bread that day", "nobody knew why it rained so long",
           "ships sail far and never come home", "the old clock struck nine and then stopped"]
    footer = "posted to the board by {} on this site at {} hours"
    docs = [(i, f"{line}\n{footer.format(name, i + 10)}\nok\n", i) for i, (line, name) in enumerate(zip(own, ["ann", "bob", "cy", "dee", "eve"]))]
    copied = "a first line that only copies have in common\nand a second line that only copies have in common"
    docs += [(i, copied, 0) for i in range(10, 40)] + [(50, None, 0), (51, "", 0), (None, "x\n\ny", 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, line long")
    kept = {r["doc_id"]: r["text"] for r in templates.drop_recurring_lines(frame).collect()}
    assert len(kept) == len(docs)
    assert [kept[i] for i in range(5)] == [f"{line}\nok\n" for line in own]
    assert {kept[i] for i in range(10, 40)} == {copied}
    assert (kept[50], kept[51], kept[None]) == (None, "", "x\n\ny")
    assert templates.drop_recurring_lines(frame.limit(0)).count() == 0


def test_shared_block_between_blank_lines(spark):
    # invented prose around a notice of three lines
    words = ["red", "blue", "green", "black", "white"]
    notice = ["this notice must stay with every copy of it", "no part of it may be sold without our consent",
              "ask the office for the terms that apply here"]
    before = ["the {} boat left the harbour before the sun rose", "its {} sails were mended twice on the way"]
    after = ["a {} gull followed it for most of the day", "by night the {} lamp could be seen from shore"]
    docs = [(i, "\n\n".join(line.format(word) for line in [f"{word} {before[0]}", f"{word} {before[1]}", *notice,
                                                          f"{word} {after[0]}", f"{word} {after[1]}"]))
            for i, word in enumerate(words)]
    kept = templates.drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    for row in kept.collect():
        assert [line for line in row["text"].split("\n") if line] == [
            f"{words[row['doc_id']]} {line.format(words[row['doc_id']])}" for line in before + after]


def texts_after(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in templates.drop_recurring_lines(rows).orderBy("doc_id").collect()]


def prose(seed, lines):
    """Invented lines of ten words that no other seed has."""
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=5)) + " " + " ".join("".join(pick.choices("aeioulmnrst", k=4)) for _ in range(9))
            for _ in range(lines)]


def test_long_shared_block_goes_and_near_copies_stay(spark):
    # an invented notice of eight lines, at the top, in the middle and at the end
    notice = prose("notice", 8)
    own = [prose(i, 5) for i in range(30)]
    texts = ["\n".join([*lines[:i % 3 * 2], *notice, *lines[i % 3 * 2:]]) for i, lines in enumerate(own)]
    copied = prose("copied", 12)
    copies = ["\n".join([*copied[:i % 12], copied[i % 12] + f" edit{i}", *copied[i % 12 + 1:]]) for i in range(60)]
    assert texts_after(spark, texts + copies) == ["\n".join(lines) for lines in own] + copies


def test_copies_do_not_protect_a_line(spark):
    # an invented notice in 20 documents and in 60 copies of another one
    notice = "all of this may be read by anyone who asks"
    own = [*("\n".join(prose(i, 3)) for i in range(20)), *["\n".join(prose("copied", 3))] * 60]
    assert texts_after(spark, [f"{text}\n{notice}" for text in own]) == own


def test_short_lines(spark):
    # invented lines under six words: one in twelve documents, one in five
    own = ["\n".join(prose(i, 3)) for i in range(12)]
    texts = [f"{text}\nAll rights reserved." + "\nSee below." * (i < 5) for i, text in enumerate(own)]
    assert texts_after(spark, texts) == [text + "\nSee below." * (i < 5) for i, text in enumerate(own)]


def test_fields_in_several_places(spark):
    # invented names and towns, each of them in several documents
    own = ["\n".join(prose(i, 3)) for i in range(40)]
    line = "this story was written by {} for the daily news of {} and may be shared"
    texts = [f"{text}\n" + line.format("ann bob cy dee eve".split()[i % 5], "rome oslo bonn lima".split()[i // 5 % 4]) for i, text in enumerate(own)]
    assert texts_after(spark, texts) == own
    # names and towns that occur once
    texts = [f"{text}\n" + line.format(text.split()[0], text.split()[10]) for text in own]
    assert texts_after(spark, texts) == own


def test_rows_of_figures_stay(spark):
    # invented figures
    texts = ["\n".join([*prose(i, 2), *(" ".join(str(i * 1000 + row * 10 + n) for n in range(7)) for row in range(5))]) for i in range(20)]
    assert texts_after(spark, texts) == texts


def test_short_lines_of_common_words_stay_at_any_size(spark):
    # invented prose in which a third of the words are "and"
    for size in (60, 400):
        own = ["\n".join(" and ".join(line.split()[:5]) for line in prose(i, 3)) for i in range(size)]
        texts = [f"{text}\n{'And.' if i % 2 else 'Then and now.'}\nReleased under the MIT License." for i, text in enumerate(own)]
        assert texts_after(spark, texts) == [f"{text}\nAnd." if i % 2 else text for i, text in enumerate(own)]


def test_any_column_names(spark):
    # invented rows whose columns are called like the ones used inside
    rows = [("\n".join(prose(i, 3)) + "\nall of this may be read by anyone who asks", i, "kept", None) for i in range(9)]
    frame = spark.createDataFrame(rows, "text string, document int, dropped string, row string")
    got = templates.drop_recurring_lines(frame)
    assert got.columns == frame.columns
    assert sorted(map(tuple, got.collect())) == sorted(("\n".join(prose(i, 3)), i, "kept", None) for i in range(9))


def test_only_wanted_words_are_counted_one_by_one(spark):
    # made-up texts
    texts = spark.createDataFrame([("See below, (SEE) x-ray\nbelow.",), ("a b\tc  see",), ("",), (None,)], "text string")
    wanted = spark.createDataFrame([("see",), ("below",), ("never",)], "word string")
    assert {tuple(row) for row in templates.word_counts(texts, wanted).collect()} == {("see", 3), ("below", 2), (None, 5)}
