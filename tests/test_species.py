"""Cats against dogs: species by most of a breed's names, results by breed."""

from __future__ import annotations

import hashlib

from pelage.plans.species import species_of, species_results

SCHEMA = "id string, class_name string, features array<double>"


def held_out(name: str) -> bool:
    return int(hashlib.md5(f"20:{name}".encode()).hexdigest()[:8], 16) / 2**32 >= 0.7


def photos(breed: str, count: int, features: list[float], other: int = 0) -> list[tuple]:
    """``count`` photos of a breed, the first ``other`` of them with the name in the wrong case."""
    return [(f"{breed}_{i}.jpg.json", breed.swapcase() if i < other else breed, features) for i in range(count)]


def test_most_names_decide_the_species(spark):
    rows = photos("Siam", 5, [1.0], 2) + photos("pug", 5, [1.0], 2) + photos("tie", 4, [1.0], 2) + photos("Élan", 1, [1.0]) + photos("", 3, [1.0])
    found = species_of(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [("pug", "dog"), ("siam", "cat"), ("tie", "dog"), ("élan", "cat")]


def test_a_cat_that_looks_like_a_dog_is_taken_for_one(spark):
    rows = (photos("Siam", 40, [2.0, 0.1], 7) + photos("pug", 40, [0.1, 2.0], 7) + photos("hound", 30, [0.0, 1.5]) + photos("Lynx", 9, [0.1, 1.9])
            + photos("", 9, [5.0, 5.0]))
    found = species_results(spark.createDataFrame(rows, SCHEMA))
    n = {breed: sum(held_out(r[0]) for r in rows if r[1].lower() == breed) for breed in ("siam", "pug", "hound", "lynx")}
    assert min(n.values()) > 0
    assert found.columns == ["breed", "species", "n_test", "n_correct"]
    assert sorted(map(tuple, found.collect())) == [
        ("hound", "dog", n["hound"], n["hound"]), ("lynx", "cat", n["lynx"], 0), ("pug", "dog", n["pug"], n["pug"]), ("siam", "cat", n["siam"], n["siam"])]


def test_without_cats_nothing_is_correct_or_wrong(spark):
    rows = photos("pug", 20, [0.1, 2.0])
    assert [tuple(r) for r in species_results(spark.createDataFrame(rows, SCHEMA)).collect()] == [
        ("pug", "dog", sum(held_out(r[0]) for r in rows), None)]
