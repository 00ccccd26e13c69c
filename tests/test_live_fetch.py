"""Live calls with a stand-in for the network."""

from obsmart.plans import geocode
from obsmart.sources import transport


def test_cities_are_located_and_every_call_leaves_a_row(spark):
    # Made-up answers: one city is unknown, one weather call times out.
    def answer(url):
        if "q=" in url:
            return 200, "[]" if "Nowhere" in url else f'[{{"lat": {41.9 if "Rome" in url else 54.35}, "lon": 19.0}}]', None
        return (None, None, "ReadTimeout") if "41.9" in url else (200, '{"id": 1}', None)

    settings = spark.createDataFrame([(1, "Gda\u0144sk,Nowhere,Rome", "PL")], "setting_id long, cities string, country_code string")
    calls = transport.fetch_coordinates(geocode.configured_cities(settings), answer, 2)
    located = geocode.geocode_cities(settings, calls)
    assert {r.city: r.lat for r in located.collect()} == {"Nowhere": None, "Rome": 41.9, "Gda\u0144sk": 54.35}
    got = {r.city: (r.status_code, r.error, r.body) for r in transport.fetch_observations(located, answer, 2).collect()}
    assert got == {"Rome": (None, "ReadTimeout", None), "Gda\u0144sk": (200, None, '{"id": 1}')}
