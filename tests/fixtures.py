"""Small raw tables built in the tests, with the awkward rows the exports carry:
repeated ids, unknown patients, NULL and unknown encounters, blank stops,
mixed-case values and unreadable numbers.  All values are made up."""

PATIENTS = [
    # id, birthdate, deathdate, gender, race, ethnicity
    ("p10", "1980-01-15", None, "M", "White", "hispanic"),
    ("p9", "1990-12-30", "", "f", "ASIAN", "nonhispanic"),
    ("p2", "2000-02-29", "1999-01-01", " F", None, "other"),
    ("p2", "2000-02-29", "1999-01-01", " F", None, "other"),
    ("p3", "1970-07-07", "2020-05-05", None, "native", None),
]
ENCOUNTERS = [
    # id, patient, start, stop, encounterclass
    ("e1", "p10", "2020-01-01T23:30:00-05:00", "2020-01-05T10:00:00Z", "Inpatient"),
    ("e2", "p9", "2020-02-01T08:00:00Z", None, "EMERGENCY"),
    ("e3", "p9", "2020-03-01T08:00:00Z", "", "urgentcare"),
    ("e4", "ghost", "2020-04-01T08:00:00Z", "2020-04-02T08:00:00Z", "inpatient"),
    ("e5", "p2", "2020-05-03T08:00:00Z", "2020-05-01T08:00:00Z", "wellness"),
    ("e6", "p10", "2021-06-01T08:00:00Z", "2021-06-01T09:00:00Z", None),
    ("e6", "p10", "2021-06-01T08:00:00Z", "2021-06-01T09:00:00Z", None),
]
CONDITIONS = [
    # start, stop, patient, encounter, code, description
    ("2020-01-02", None, "p10", "e1", "100", "Diabetes mellitus type 2"),
    ("2020-02-02", "", "p9", "e2", "100", "Diabetes mellitus type 2"),
    ("2020-02-03", "2020-01-01", "p9", None, "200", "Hypertension"),
    ("2020-02-04", "2020-02-04", "p2", "e404", "300", "MÉNIÈRE disease"),
    ("2020-02-05", None, "ghost", "e1", "100", "Diabetes mellitus type 2"),
    ("2020-02-06", None, "p3", "e2", "101", "diabetes 50% of_time"),
]
MEDICATIONS = [
    # start, stop, patient, encounter, code
    ("2020-01-10T08:00:00Z", "2020-01-10T07:00:00Z", "p10", "e1", "m1"),
    ("2020-01-10T08:00:00Z", None, "p9", None, "m2"),
    ("2020-01-10T08:00:00Z", "2020-01-05T08:00:00Z", "p2", "e5", "m1"),
]
PROCEDURES = [
    # start, patient, encounter, code
    ("2020-01-03T08:00:00Z", "p10", "e1", "x1"),
    ("2020-01-03T08:00:00Z", "p2", "e6", "x2"),
]
OBSERVATIONS = [
    # date, patient, encounter, code, description, value, units, type
    ("2020-01-02T10:00:00Z", "p10", "e1", "8302-2", "Body Height", "180", "cm", "numeric"),
    ("2020-01-02T10:00:00Z", "p10", "e1", "8302-2", "Body height standing", " 98.6 ", "cm",
     "Numeric"),
    ("2020-01-03T10:00:00Z", "p9", "e2", "8302-2", "Body Height", "1e3", "cm", " numeric"),
    ("2020-01-04T10:00:00Z", "p9", None, "29463-7", "Body Weight", "12,5", "kg", "numeric"),
    ("2020-01-05T10:00:00Z", "p2", "e5", "29463-7", "Body Weight", "NaN", "kg", "numeric"),
    ("2020-01-06T10:00:00Z", "p3", "e9", "29463-7", "Body Weight", "-3", "kg", "numeric"),
    ("2020-01-07T10:00:00Z", "p3", None, "72166-2", "Tobacco smoking status", "Never", None,
     "text"),
    ("2020-01-08T10:00:00Z", "p3", None, "72166-2", "Tobacco smoking status", "1d", None,
     None),
    ("2020-01-09T10:00:00Z", "p10", None, "8867-4", "Heart rate", "1d", "/min", "numeric"),
]

SCHEMAS = {
    "patients": "id string, birthdate string, deathdate string, gender string, race string, "
                "ethnicity string",
    "encounters": "id string, patient string, start string, stop string, "
                  "encounterclass string",
    "conditions": "start string, stop string, patient string, encounter string, code string, "
                  "description string",
    "medications": "start string, stop string, patient string, encounter string, code string",
    "procedures": "start string, patient string, encounter string, code string",
    "observations": "date string, patient string, encounter string, code string, "
                    "description string, value string, units string, type string",
}
ROWS = {"patients": PATIENTS, "encounters": ENCOUNTERS, "conditions": CONDITIONS,
        "medications": MEDICATIONS, "procedures": PROCEDURES, "observations": OBSERVATIONS}


def raw_tables(spark):
    return {name: spark.createDataFrame(ROWS[name], SCHEMAS[name]) for name in ROWS}
