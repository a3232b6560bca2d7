"""Operators on single texts against plain Python versions, exact round trips and the tokenizer libraries.

All texts are made up for these tests.
"""

import os
import re

import numpy as np
import pyarrow as pa
import pytest

from hashflow.llm import html_text, id_coder
from hashflow.llm.decontamination import templates
from hashflow.llm.packing import best_fit
from hashflow.llm.superminhash import signatures
from hashflow.llm.text_arrays import IS_SPACE, find_words, shingles, text_bytes
from hashflow.llm.text_statistics import STATISTICS, text_statistics
from hashflow.llm.token_ids import TextEncoder, tokenizer_file
from hashflow.llm.toxicity import distinct_features, fit_severity, text_totals
from hashflow.llm.unigram_counts import PieceCounter, count_tokens

ODD = ["", None, " ", "a", "A b\tC\n\nd ", "x" * 200_000, "no blank\x00", "é́ ☃ ß", "one two three four five six " * 500, "a  b   c", "\n \n"]


def lower(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


def test_words_are_runs_of_non_blanks_and_equal_words_have_equal_hashes():
    data, offsets = text_bytes(pa.array(ODD))
    found = find_words(data, offsets, IS_SPACE)
    want = [re.findall(r"[^\x20\x09-\x0D]+", lower(t or "")) for t in ODD]
    assert np.diff(found.first).tolist() == [len(w) for w in want]
    flat = [w for words in want for w in words]
    seen = {}
    for word, value in zip(flat, found.hash.tolist(), strict=True):
        assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


@pytest.mark.parametrize("size", [1, 5])
def test_shingles_of_short_texts_are_one_run(size):
    data, offsets = text_bytes(pa.array(["", "a b", "a b c d e f", "a b"]))
    words = find_words(data, offsets)
    hashes, first = shingles(words.hash, words.first, size)
    assert np.diff(first).tolist() == ([0, 2, 6, 2] if size == 1 else [0, 1, 2, 1])
    assert (hashes[first[1] : first[2]] == hashes[first[3] : first[4]]).all()


def test_signatures_estimate_similarity_and_ignore_repeats():
    rng = np.random.default_rng(0)
    shared, a, b = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (600, 200, 200))
    x, y = np.concatenate([shared, a]), np.concatenate([shared, b])
    sets = [x, y, np.concatenate([x, x]), x[:0], x[:1]]
    rows = signatures(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 252)
    assert abs((rows[0] == rows[1]).mean() - 0.6) < 0.12
    assert (rows[0] == rows[2]).all()
    assert len(set(rows[3].tolist())) == 1 and len(set(rows[4].tolist())) == 252


@pytest.mark.parametrize("ids", [[], [7], [3] * 9000, list(range(50_000)), [1, 2, 3, 4] * 3000 + [65_534]])
def test_coded_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    coded = id_coder.encode(ids)
    assert (id_coder.decode(coded) == ids).all()


def test_damaged_blocks_are_noticed_and_repeats_take_little_room():
    ids = np.random.default_rng(1).integers(0, 40_000, 5000).astype(np.uint32)
    coded = id_coder.encode(ids)
    data = bytearray(coded.data)
    data[100] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        id_coder.decode(coded._replace(data=bytes(data)))
    assert len(id_coder.encode(np.tile(ids[:50], 80)).data) < 1000
    with pytest.raises(ValueError, match="65,535"):
        id_coder.encode(np.array([65_535], np.uint32))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_wise_encoding_equals_the_library(name):
    from tokenizers import Tokenizer

    texts = [*ODD, "<|endoftext|> it's 3.5, or 3,5... x.y z", "a .b ,c", "DON'T  stop. Now"]
    library = Tokenizer.from_str(tokenizer_file(name))
    library.encode_special_tokens = True
    want = [x.ids for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [x.tolist() for x in TextEncoder(tokenizer_file(name))(pa.array(texts))] == want


def test_unigram_counts_equal_the_library_also_for_ties():
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = [("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -3.0), ("ba", -2.0), ("bab", -3.0), ("aba", -2.5)]
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    rng = np.random.default_rng(2)
    texts = ["", " ", "x", "▁a", "xxay x", "  ab", *("".join(rng.choice(list("aabbx ☃"), 30)) for _ in range(300))]
    want = [len(x.ids) for x in library.encode_batch(texts)]
    assert count_tokens(pa.array(texts), PieceCounter(vocabulary)).tolist() == want
    assert count_tokens(pa.array([None, ""]), PieceCounter(vocabulary)).tolist() == [0, 0]


def test_best_fit_places_every_document_once_without_holes():
    rng = np.random.default_rng(3)
    counts = {int(n): int(c) for n, c in zip(rng.integers(1, 101, 40), rng.integers(1, 50, 40), strict=True)} | {100: 3}
    places, placed = {}, dict.fromkeys(counts, 0)
    for length, rank, number, first, offset in best_fit(counts, 100):
        assert rank == placed[length]
        placed[length] += number
        for k in range(number):
            places.setdefault(first + k, []).append((offset, length))
    assert placed == counts
    for pieces in places.values():
        pieces.sort()
        assert [a for a, _ in pieces] == np.cumsum([0, *(n for _, n in pieces[:-1])]).tolist()
        assert sum(n for _, n in pieces) <= 100
    assert len(places) <= 1.05 * sum(n * c for n, c in counts.items()) / 100 + 1
    assert best_fit({}, 100) == []


def test_templates_hide_numbers_names_and_units():
    def words(text):
        data, offsets = text_bytes(pa.array([text]))
        return templates(data, offsets)

    one = words("If Anna buys 3 apples for 2.50 euros, how much is one?")
    two = words("If Ben Miller buys 12 apples for 7 dollars, how much is one?")
    assert one.hash.tolist() == two.hash.tolist() and one.slot.sum() == 4
    assert one.value[one.slot].tolist() != two.value[two.slot].tolist()
    assert len(words("").hash) == 0


def test_severity_grows_with_the_words_that_explain_the_grades():
    rng = np.random.default_rng(4)
    texts, grades = [], []
    for k in range(600):
        grade = (0, 0, 0, 1, 2)[k % 5]
        texts.append(" ".join([*rng.choice(["tree", "house", "river", "stone"], 12), *rng.choice(["vexl", "grumf", "snoxy"], grade, replace=False)]))
        grades.append(grade)
    features, first = distinct_features(pa.array(texts))
    model = fit_severity(features, first, np.array(grades))
    severity = model.chances(text_totals(pa.array(["tree house", "tree vexl", "grumf snoxy", "", None]), model)).sum(axis=1)
    assert severity[0] < 0.2 < 0.7 < severity[1] < severity[2] and severity[3] == severity[4] < 0.2
    harmless = fit_severity(features, first, np.zeros(600, int))
    assert harmless.chances(text_totals(pa.array(["vexl"]), harmless)).sum() < 1e-9


def test_statistics_of_odd_texts_are_finite():
    found = text_statistics(pa.array(ODD))
    assert np.isfinite(found).all() and found.shape == (len(ODD), len(STATISTICS))
    assert not found[0].any() and not found[1].any() and found[8][0] == 3000


def tree():
    table = np.array(html_text.EXAMPLES, float)
    return html_text.grow_tree(table[:, :-1], table[:, -1])


def test_tree_agrees_with_its_examples():
    table = np.array(html_text.EXAMPLES, float)
    assert (html_text.is_main(tree(), table[:, :-1]) == (table[:, -1] > 0)).all()


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<nav><a href=x>Home</a></nav><article><h1>T</h1><p>One\n  two.<p>Three</article><footer>f</footer>", "T\nOne two.\nThree"),
        ("<article><p>Text</p><div class='ad-slot'>Buy</div><form>Name</form><script>x<1</script></article>", "Text"),
        ("<article><p>Text</p></article><section id=comments><p>Nice to read, thank you all</p></section>", "Text"),
        ("<div class=content><p>Words that make a sentence.</p></div><div class=sidebar>More</div>", "Words that make a sentence."),
        ("<nav><a href=x>Only</a></nav>", ""),
        ("<div><p>The whole text is here.</p></div><aside><article>A teaser</article></aside>", "The whole text is here."),
        ("<div><p>The whole text is here.</p></div><article class=comment>So nice to read, thank you</article>", "The whole text is here."),
        ("<div><p>The whole text is here.</p></div><article><a href=x>Next story</a></article>", "The whole text is here."),
        ("<form id=page><nav><a href=x>Home</a></nav><article>Text</article><div class=footer>All rights</div></form>", "Text"),
        ("<form><div><p>The whole text is here.</p></div></form><form>Your name</form>", "The whole text is here."),
        ("<article><p>One <svg class=icon /> two</p><p>Three</p><svg><text>x</text></svg></article>", "One two\nThree"),
    ],
)
def test_main_text_of_pages(page, text):
    assert html_text.main_text(page, tree()) == text


def test_tokenizer_folder_is_an_argument():
    assert tokenizer_file("word_bpe_49k.json", os.environ["TOKENIZER_DIR"]) == tokenizer_file("word_bpe_49k.json")


def test_toxic_words_that_harmless_texts_use_once():
    """Made-up texts: a beginning that all texts have marks toxic ones only by its repeated use, in either case."""
    clean = [f"grumbel{i} walks home and reads page {i}" for i in range(60)]
    toxic = [f"GRÜMBELA{i} grümbelo{i} grümbele{i} Grümbelu{i} walks home {i}" for i in range(20)]
    clean = [t.replace("grumbel", "grümbel") for t in clean]
    texts = pa.array([*clean, *toxic, "", None])
    labels = np.array([0] * 60 + [1] * 20 + [0, 0])
    words, first = distinct_features(texts)
    model = fit_severity(words, first, labels)
    assert ((model.chances(text_totals(texts, model))[:, 0] >= 0.5) == (labels > 0)).all()
