"""Hand-written harvest reports for the tests.

Every report here is made up for the tests: worksite names, keys and
measurements are invented values.
"""

from __future__ import annotations

# One worksite, three stems: stem 1 has two logs (500 and 400 cm) and a
# species defined by the report; stem 2 has an undefined species key 9;
# stem 3 is neither processed nor positioned, so it is not a valid stem.
ASEN = """<?xml version="1.0" encoding="ISO-8859-1"?>
<HarvestedProduction><Machine>
  <ObjectDefinition><ObjectUserID>Åsen</ObjectUserID></ObjectDefinition>
  <SpeciesGroupDefinition><SpeciesGroupKey>1</SpeciesGroupKey><SpeciesGroupName>Björk</SpeciesGroupName></SpeciesGroupDefinition>
  <Stem><StemKey>1</StemKey><SpeciesGroupKey>1</SpeciesGroupKey>
    <StemCoordinates><Latitude>63.25</Latitude><Longitude>15.5</Longitude></StemCoordinates>
    <SingleTreeProcessedStem><DBH>250</DBH>
      <Log><LogVolume logVolumeCategory="m3sub">0.25</LogVolume><LogVolume logVolumeCategory="m3sob">0.5</LogVolume>
        <LogMeasurement><LogLength>500</LogLength></LogMeasurement></Log>
      <Log><LogVolume logVolumeCategory="m3sub">0.125</LogVolume>
        <LogMeasurement><LogLength>400</LogLength></LogMeasurement></Log>
    </SingleTreeProcessedStem></Stem>
  <Stem><StemKey>2</StemKey><SpeciesGroupKey>9</SpeciesGroupKey>
    <StemCoordinates><Latitude>63.5</Latitude><Longitude>15.75</Longitude></StemCoordinates>
    <SingleTreeProcessedStem><DBH>180</DBH>
      <Log><LogVolume logVolumeCategory="m3sub">0.0625</LogVolume>
        <LogMeasurement><LogLength>310</LogLength></LogMeasurement></Log>
    </SingleTreeProcessedStem></Stem>
  <Stem><StemKey>3</StemKey><SpeciesGroupKey>1</SpeciesGroupKey></Stem>
</Machine></HarvestedProduction>
"""


def stem(key: int, species: int | None, dbh: int | None, logs: list[tuple[int | None, list[tuple[str, float | None]]]],
         lat: float | None = 60.0, lon: float | None = 15.0, date: str | None = None) -> str:
    """XML text of one stem: ``logs`` holds (length, [(category, volume), ...])."""
    parts = [f"<Stem><StemKey>{key}</StemKey>"]
    if species is not None:
        parts.append(f"<SpeciesGroupKey>{species}</SpeciesGroupKey>")
    if date is not None:
        parts.append(f"<HarvestDate>{date}</HarvestDate>")
    if lat is not None or lon is not None:
        lat_x = "" if lat is None else f"<Latitude>{lat}</Latitude>"
        lon_x = "" if lon is None else f"<Longitude>{lon}</Longitude>"
        parts.append(f"<StemCoordinates>{lat_x}{lon_x}</StemCoordinates>")
    parts.append("<SingleTreeProcessedStem>")
    if dbh is not None:
        parts.append(f"<DBH>{dbh}</DBH>")
    for length, volumes in logs:
        vol = "".join(
            f'<LogVolume logVolumeCategory="{c}">{"" if v is None else v}</LogVolume>' for c, v in volumes
        )
        meas = "" if length is None else f"<LogMeasurement><LogLength>{length}</LogLength></LogMeasurement>"
        parts.append(f"<Log>{vol}{meas}</Log>")
    parts.append("</SingleTreeProcessedStem></Stem>")
    return "".join(parts)


def report(worksites: list[str | None], species: list[tuple[int | None, str | None]], stems: list[str]) -> str:
    """XML text of one report with the given worksite ids, species list and stems."""
    objs = "".join(
        "<ObjectDefinition><ObjectUserID>" + ("" if w is None else w) + "</ObjectUserID></ObjectDefinition>"
        for w in worksites
    )
    defs = "".join(
        "<SpeciesGroupDefinition>"
        + ("" if k is None else f"<SpeciesGroupKey>{k}</SpeciesGroupKey>")
        + ("" if n is None else f"<SpeciesGroupName>{n}</SpeciesGroupName>")
        + "</SpeciesGroupDefinition>"
        for k, n in species
    )
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n<HarvestedProduction><Machine>'
        + objs + defs + "".join(stems) + "</Machine></HarvestedProduction>"
    )
