import numpy as np

from tests.llm.corpus import ODD, frame, text
from tillpoint.llm.toxicity import Restorer, count_characters, language_model, may_hide_words, score_toxicity

# "grobash" and "zulkip" are made-up insults.
TOXIC = {i: text(15, i) + (" grobash " if i % 2 else " zulkip ") + text(15, i + 5000) for i in range(1, 41)}
CLEAN = {i: text(30, i) for i in range(101, 301)}


def test_restores_disguised_words(spark):
    model = language_model(count_characters(frame(spark, TOXIC | CLEAN)))
    assert np.allclose(np.exp(model).sum(axis=2), 1)
    restore = Restorer(model, {b"grobash", b"zulkip"}).words
    texts = [b"a gr0b4$h b", b"z u l k i p", b"zuuuuulkip", b"Z.u.l.k.i.p!", b"plain 42 words", b""]
    found = [w & {b"grobash", b"zulkip"} for w in restore(texts)]
    assert found == [{b"grobash"}, {b"zulkip"}, {b"zulkip"}, {b"zulkip"}, set(), set()]
    assert may_hide_words(texts).tolist() == [True, True, True, True, False, False]


def test_letters_set_apart_may_be_several_words(spark):
    # Made up for the test: disguised made-up insults after other letters, and one stretched far.
    docs = frame(spark, TOXIC | CLEAN | {i: f"you are a {text(5, i)} to you" for i in range(500, 560)})
    restore = Restorer(language_model(count_characters(docs)), {b"grobash", b"zulkip"}).words
    texts = [b"such a z u l k i p", b"y o u z u l k i p", b"z" + b"u" * 60 + b"lkip", b"y o u a r e " * 9 + b"a g r o b a s h"]
    assert [w & {b"grobash", b"zulkip"} for w in restore(texts)] == [{b"zulkip"}] * 3 + [{b"grobash"}]


def test_restores_words_disguised_at_their_end(spark):
    # "dumb", "grass" and "vipt" stand for insults; their disguised forms are made up for the test.
    docs = frame(spark, CLEAN | {i: f"{text(5, i)} dumb grass vipt" for i in range(500, 520)})
    insults = {b"dumb", b"grass", b"vipt"}
    restore = Restorer(language_model(count_characters(docs)), insults).words
    texts = [b"so dum8", b"gra$$", b"vip7 it is", b"vip+", b"(dum8!)", b"well!", b"page 7"]
    assert [w & insults for w in restore(texts)] == [{b"dumb"}, {b"grass"}, {b"vipt"}, {b"vipt"}, {b"dumb"}, set(), set()]
    assert b"well" in next(restore([b"well!"]))


def test_held_out_accuracy_and_odd_rows(spark):
    hidden = {401: text(20, 1) + " gr0bash", 402: text(20, 2) + " z u l k i p " + text(5, 3), 403: text(20, 4)}
    docs = frame(spark, TOXIC | CLEAN | hidden | ODD).withColumnRenamed("lang", "toxicity")
    labels = spark.createDataFrame([*((i, 1) for i in TOXIC), *((i, 0) for i in CLEAN), (None, 1), (5, None)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.toxicity for r in score_toxicity(docs, labels, labels["doc_id"] % 4 != 0).collect()}
    assert all(scores[i] >= 0.5 for i in [*TOXIC, 401, 402])
    assert all(scores[i] < 0.5 for i in [*CLEAN, 403, *ODD])
    assert {r.toxicity for r in score_toxicity(docs, labels.limit(0)).collect()} == {scores[900]}
    assert score_toxicity(docs.limit(0), labels).count() == 0
