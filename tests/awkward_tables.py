"""Small synthetic input tables covering the edge cases that the schemas allow.

Reviews are skewed towards one product, one user and one group of duplicates. IDs differ only in
case or whitespace or contain non-ASCII characters, ratings are malformed or negative, and vectors
are identical, zero or invalid.
"""

import random
from datetime import timedelta

from tests.support import NEW_YEAR, make_raw_review

USERS = [f"u{n}" for n in range(36)] + [
    "U1",
    "u1 ",
    "\U0001f600",
    "Ａ",
    "tab\tbed",
    "o'hara",
]
PRODUCTS = [f"p{n}" for n in range(62)] + [
    "007",
    "7",
    "P1",
    " p1",
    "\U0001f4a1",
    "Ａ",
    "a,b",
]
RATINGS = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "5",
    "4.0",
    "3.7",
    " 4 ",
    "+5",
    "3e0",
    ".5",
    "0",
    "-1",
    "-3",
    "7.5",
]
INVALID_RATINGS = [
    None,
    "",
    " ",
    "nan",
    "inf",
    "4d",
    "4,5",
    "４",
    "1e999",
    "4\n",
    "\t4",
]
WORDS = ["good", "sturdy", "lid", "très", "耐用", "10", "istanbul", "größe"]
TEXTS = [
    *WORDS,
    "GOOD",
    "ISTANBUL",
    "TRÈS",
    "İYİ",
    "café",
    "!!!",
    '"',
    "\\",
    "\r\n",
    "\t",
    "NA",
]
RATING_COUNTS = [
    None,
    "",
    "317",
    " 7,252 ",
    "3K",
    "1.4K",
    "3k",
    "K",
    "1.2M",
    "1.",
    "12\n",
]


def _generate_review(rng: random.Random, review_id: int) -> dict:
    user = rng.choices(
        [USERS[0], rng.choice(USERS), None, "", "u1,u2"], [15, 80, 1, 1, 2]
    )[0]
    product = rng.choices(
        [PRODUCTS[0], rng.choice(PRODUCTS), None, ""], [33, 65, 1, 1]
    )[0]
    loaded_at = NEW_YEAR + timedelta(days=27, hours=rng.randrange(24 * 10))
    delay = rng.choice(
        [timedelta(hours=5), timedelta(7), timedelta(7, 0, 1), timedelta(-1)]
    )
    text = " ".join(rng.choices(TEXTS, k=rng.choices([0, 1, 6, 700], [5, 5, 40, 1])[0]))
    return make_raw_review(
        review_id,
        user,
        product,
        rng.choice(INVALID_RATINGS if rng.random() < 0.08 else RATINGS),
        review_content=rng.choices([text, None], [20, 1])[0],
        product_name=rng.choices([f"Lamp\t{product}", "lamp", "", None], [20, 1, 1, 1])[
            0
        ],
        category=rng.choices(["Home|Lid,Good", "Tools", "", None], [9, 9, 1, 1])[0],
        rating_count=rng.choice(RATING_COUNTS),
        reviewed_at=rng.choices([loaded_at - delay, None], [20, 1])[0],
        loaded_at=loaded_at,
    )


def _edits(rng: random.Random, reviews: list[dict]) -> list[dict]:
    edits = []
    for edit_id in range(70):
        edit = _generate_review(
            rng, rng.choice([rng.randrange(40), 1000 + rng.randrange(30)])
        )
        if edit_id % 6 == 0:
            edit.update(user_id=f"new user {edit_id % 4}")
        if edit_id % 7 == 0:
            edit.update(product_id=f"new product {edit_id % 3}")
        edit_kind = rng.choices(["upsert", "delete", "DELETE", None], [14, 4, 1, 1])[0]
        edited_at = rng.choice([None, NEW_YEAR, NEW_YEAR + timedelta(1)])
        edits.append(
            {**edit, "edit_id": edit_id, "edit_kind": edit_kind, "edited_at": edited_at}
        )
    deleted_reviews = [
        row
        for row in reviews
        if row["product_id"] in ("p5", "p31") or row["user_id"] == "u9"
    ]
    for edit_id, row in enumerate(deleted_reviews, 100):
        deleted_at = NEW_YEAR + timedelta(9)
        edits.append(
            {
                "edit_id": edit_id,
                "review_id": row["review_id"],
                "edit_kind": "delete",
                "edited_at": deleted_at,
            }
        )
    return edits + edits[:5]


def _generate_requests(rng: random.Random, reviews: list[dict]) -> list[tuple]:
    requests = []
    for request_id in range(60):
        review = rng.choice(reviews)
        candidates = rng.choices(
            [*PRODUCTS, None, "unknown"], k=rng.choice([1, 4, 15, 30, 200])
        )
        lead_time = rng.choice(
            [
                timedelta(0),
                timedelta(2),
                timedelta(7),
                timedelta(7, 0, 1),
                timedelta(-1),
            ]
        )
        requests.append(
            (
                request_id,
                rng.choices([review["user_id"], "visitor"], [9, 1])[0],
                rng.choices(
                    [PRODUCTS[0], rng.choice(PRODUCTS), None, "unknown"], [6, 12, 1, 1]
                )[0],
                rng.choices(
                    [[*candidates, review["product_id"]], [], None], [18, 1, 1]
                )[0],
                rng.choice([None, None, 1, 5, 0, -1, 2**31 - 1]),
                review["reviewed_at"] and review["reviewed_at"] - lead_time,
            )
        )
    return requests + requests[:4]


def _generate_vectors(rng: random.Random, ids: list[str], dim: int) -> list[tuple]:
    def sample_vector() -> list[float]:
        return [rng.gauss(0, 1) for _ in range(dim)]

    shared_vector = sample_vector()
    sampled_ids = [
        key for key in [*ids, "never reviewed"] if key == ids[0] or rng.random() < 0.93
    ]
    return [
        (key, rng.choices([sample_vector(), shared_vector, [0.0] * dim], [12, 6, 1])[0])
        for key in sampled_ids
    ]


def build_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    reviews = [_generate_review(rng, review_id) for review_id in range(500)]
    reviews += reviews[:20] + [make_raw_review(250_000, "u3", "p3", 4)] * 60
    rng.shuffle(reviews)
    products = [*PRODUCTS, "new product 0", "new product 1"]
    invalid_vectors = [
        None,
        [],
        [1.0] * 48,
        [float("nan")] * 64,
        [None] + [1.0] * 63,
        [float("inf")] * 64,
    ]
    vectors = dict(_generate_vectors(rng, products, 64)) | dict(
        zip(PRODUCTS[10:], invalid_vectors)
    )
    layer_weights = [[rng.uniform(-0.2, 0.2) for _ in range(32)] for _ in range(2)]
    return {
        "reviews": reviews,
        "review_files": [(1, "null.csv", None), (2, "headless.csv", "u1,p1,4")],
        "review_edits": _edits(rng, reviews),
        "rec_requests": _generate_requests(rng, reviews),
        "product_vectors": list(vectors.items()),
        "token_vectors": [
            (word, [rng.gauss(0, 1) for _ in range(32)]) for word in WORDS
        ],
        "user_weights": _generate_vectors(rng, USERS, 32),
        "product_weights": _generate_vectors(rng, products, 32),
        "layer_weights": [("output", *layer_weights, -0.25)],
    }
