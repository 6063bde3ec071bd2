"""Topics of reviews, on texts made up for the test from words of separate themes."""

from __future__ import annotations

import random
from collections import Counter

from tendero.operators.topics import review_topics, topic_shares

# Words of three invented themes.
THEMES = {
    "entrega": ["repartidor", "demora", "paquete", "camino", "puerta", "envío"],
    "sabor": ["dulce", "rico", "fresco", "salado", "crema", "queso"],
    "ropa": ["talla", "tela", "costura", "manga", "color", "botón"],
}
SCHEMA = "review_id long, review_text string, sentiment string"


def test_topics_follow_the_themes(spark):
    draw = random.Random(5)
    themes = [draw.choice(list(THEMES)) for _ in range(600)]
    rows = [(n, " de la ".join(draw.choices(THEMES[theme], k=9)), theme) for n, theme in enumerate(themes)]
    rows += [(1000, None, "entrega"), (1001, "de la 12", None)]
    assigned, named = review_topics(spark.createDataFrame(rows, SCHEMA), topics=3)
    found = {r.review_id: r.topic for r in assigned.collect()}
    assert len(found) == 602 and found[1000] is None and found[1001] is None
    pairs = Counter((theme, found[n]) for n, theme in enumerate(themes))
    assert sum(max(pairs[theme, topic] for topic in range(3)) for theme in THEMES) >= 0.95 * len(themes)
    assert {frozenset(r.words[:6]) for r in named.collect()} == {frozenset(words) for words in THEMES.values()}

    shares = topic_shares(assigned, named).collect()
    assert sum(r.reviews for r in shares) == 602
    for label in (*THEMES, None):
        assert abs(sum(r.share_pct for r in shares if r.sentiment == label) - 100) < 1e-9


def test_reviews_without_words_have_no_topic(spark):
    for rows in ([], [(1, None, "a"), (2, "de la", None)]):
        assigned, named = review_topics(spark.createDataFrame(rows, SCHEMA))
        assert [r.topic for r in assigned.collect()] == [None] * len(rows)
        assert topic_shares(assigned, named).where("topic is not null").count() == 0
