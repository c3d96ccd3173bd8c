"""Search and media documents on hand-built listings (values made up for the test)."""

import json

from realign.functions.states import state_map_frame
from realign.plans.documents import media_documents, media_documents_sized, search_documents
from tests.rows import listing_row as r, listings


def test_search_document_fields_and_fallbacks(spark):
    rows = [
        r("1", "SEGMENT#METADATA", "2024-01-01T00:00:00Z", "2023-12-01T00:00:00Z", client_id="c1",
          first_published_at="2024-01-05T00:00:00Z", assigned_to_id=None, created_by_id="u1"),
        r("1", "SEGMENT#PRICE", "2024-02-01T00:00:00Z", data='{"type": "sale", "amounts": {"sell": 100}}'),
        r("1", "SEGMENT#STATE", "2024-01-15T00:00:00Z", data='{"type": "pending_approval", "reasons": []}'),
        r("1", "SEGMENT#ATTRIBUTES", "2024-01-01T00:00:00Z", category="residential",
          data='{"age": "7.9", "size": "100", "has_garden": "yes", "street": "{Width=5, Direction=North}"}'),
        r("2", "SEGMENT#PRICE", "2024-02-01T00:00:00Z", data="{}"),
        r("3", "SEGMENT#METADATA", "2024-01-01T00:00:00Z"),
    ]
    out = sorted(search_documents(listings(spark, rows), state_map_frame(spark)).collect(), key=lambda x: x.PK)
    assert [x.PK for x in out] == ["1", "3"]
    assert json.loads(out[1].data)["price"] == {} and json.loads(out[1].data)["state"] == {}
    env = out[0]
    assert (env.SK, env.country, env.status, env.updated_at, env.version) == \
        ("SEGMENT#catalog", "ae", "listing.updated", "2025-01-01T00:00:00Z", 1735689600000000000)
    doc = json.loads(env.data)
    assert doc["id"] == "1" and doc["reference"] == "1"
    assert doc["updatedAt"] == "2024-02-01T00:00:00Z" and doc["audit"]["event"] == "2024-02-01T00:00:00Z"
    assert doc["price"]["amounts"] == {"sale": "100"}
    assert doc["price"]["downpayment"] == 0 and doc["price"]["paymentMethods"] == []
    assert doc["state"] == {"type": "draft_pending_approval", "stage": "draft"}
    assert doc["age"] == 7 and doc["size"] == 100.0 and "hasGarden" not in doc
    assert doc["street"] == {"width": 5, "direction": "North"}
    assert doc["client"] == {"id": "c1"} and doc["location"] == {} and doc["title"] == {}
    assert doc["description"] == {} and "assignedTo" not in doc and doc["createdBy"] == {"id": "u1"}
    assert doc["publishedAt"] == "2024-01-05T00:00:00Z"


def test_media_document_image_rules(spark):
    images = {"images": [
        {"original": {"url": "o1", "height": 10, "width": 20}, "watermarked": {"url": "w1"}},
        {"original": {"height": 1}},
        {"original": {"url": "o3", "height": 1, "width": 2}, "source": {"url": "s3"}},
    ]}
    rows = [r("1", "SEGMENT#MEDIA", "2024-01-01T00:00:00Z", "2023-01-01T00:00:00Z", data=json.dumps(images),
              client_id="c1", version=3),
            r("2", "SEGMENT#MEDIA", "2024-01-01T00:00:00Z", data='{"images": null}')]
    out = {x.PK: json.loads(x.data) for x in media_documents(listings(spark, rows)).collect()}
    d1 = out["1"]
    assert d1["audit"]["event"] == "2023-01-01T00:00:00Z" and d1["videos"] == {} and d1["version"] == 3
    first, missing, third = d1["images"]
    assert missing is None
    assert first["watermarked"] == {"url": "w1"} and first["source"] == {"url": "o1"}
    assert first["sizes"]["thumbnail"] == {"height": 10, "width": 20, "jpg": {"url": "w1"}, "webp": {"url": "w1"}}
    assert third["watermarked"] == {"url": "o3"} and third["source"] == {"url": "s3"}
    assert out["2"]["images"] == []


def test_size_limit_counts_characters(spark):
    rows = [r("1", "SEGMENT#MEDIA", "2024-01-01T00:00:00Z", data='{"images": []}')]
    sized = media_documents_sized(listings(spark, rows)).collect()[0]
    base = sized.chars
    assert base == len(sized.data)
    docs = media_documents(listings(spark, rows), limit=base)
    assert docs.count() == 1
    assert media_documents(listings(spark, rows), limit=base - 1).count() == 0


def test_five_encodings_give_the_same_document(spark):
    from tests.test_payload import encodings
    # Made-up payloads, each written in the five encodings for five listings.
    attrs = {"age": 7, "size": 120, "category": "residential", "street": {"Width": 5, "Direction": "North"},
             "title": {"ar": "a", "en": "b"}, "has_garden": True}
    price = {"type": "sale", "amounts": {"sale": 801012.22}, "downpayment": 5, "payment_methods": ["cash"]}
    state = {"type": "pending_approval", "reasons": [{"ar": "x", "en": "y"}]}
    rows = []
    for i, (a, p, s) in enumerate(zip(encodings(attrs), encodings(price), encodings(state))):
        lid = str(i)
        rows += [r(lid, "SEGMENT#METADATA", "2024-01-01T00:00:00Z", client_id="c"),
                 r(lid, "SEGMENT#ATTRIBUTES", "2024-01-01T00:00:00Z", data=a),
                 r(lid, "SEGMENT#PRICE", "2024-01-01T00:00:00Z", data=p),
                 r(lid, "SEGMENT#STATE", "2024-01-01T00:00:00Z", data=s)]
    docs = [json.loads(x.data) for x in search_documents(listings(spark, rows), state_map_frame(spark)).collect()]
    for d in docs:
        d.pop("id")
        d.pop("reference")
    assert len(docs) == 5 and all(d == docs[0] for d in docs)
    assert docs[0]["price"]["amounts"] == {"sale": "801012.22"} and docs[0]["state"]["type"] == "draft_pending_approval"
    assert docs[0]["street"] == {"width": 5, "direction": "North"} and docs[0]["hasGarden"] is True
