"""A small made-up master table, alias table and three purchased lists for tests."""

from firmmatch.schemas import COMPANY_ALIAS, CRM_COMPANY, INCOMING_LIST

# Made-up companies; phones, sites and addresses are invented for the tests.
MASTER = [
    (2, "Acme Tools Inc", "10 Oak Street", "Springfield", "IL", "62701", "217-555-0100", "www.acmetools.example", "Ann"),
    (10, "Acme Tools", "10 Oak St", "Springfield", "IL", "62701", None, None, "Bob"),
    (3, "Globex Corporation", "500 Industrial Parkway", "Shelbyville", "IL", "62565", "(217) 555-0199", None, None),
    (4, "Nine Twelve", "77 Main Street", "Capital City", "IL", "62702", None, "9twelve.example", None),
    (5, "Initech LLC", "PO Box 12", "Springfield", "IL", "62701", None, None, None),
]

ALIASES = [("9-12", "Nine Twelve"), ("9 12", "nine twelve"), ("Blank Brand", "   ")]

LISTS = [
    # list_a
    ("list_a", 1, "The Acme Tools Company", "10 Oak St.", None, None, "Springfield", "il", "62701-1234", None, None),
    ("list_a", 2, "Acme Supply", "10 Oak Street", None, None, "Springfield", "IL", None, None, "217.555.0100"),
    ("list_a", 3, "Acme Supply", "10 Oak Street", None, None, "Springfield", "IL", None, None, None),
    ("list_a", 4, "Acme Tools", "10 Industrial Pkwy", None, None, "Springfield", "IL", "62701", None, None),
    ("list_a", 5, "Initech", "PO Box 12", None, None, "Springfield", "IL", "62701", None, None),
    ("list_a", 6, "Initech", "PO Box 12", None, None, "Springfield", "IL", "62701", None, None),
    ("list_a", 7, "Hooli", "9 Elm Road", "Suite 4", None, "Springfield", "IL", "62701", None, None),
    ("list_a", 8, "Hooli", "9 Elm Rd", None, None, "Springfield", "IL", "62701", None, None),
    ("list_a", 8, "Hooli", "9 Elm Rd", None, None, "Springfield", "IL", "62701", None, None),
    # list_b
    ("list_b", 1, "9-12", "77 Main St", None, None, None, None, None, "http://9twelve.example/store?id=3", "1-800-555-0000"),
    ("list_b", 2, "Hooli Inc", "9 Elm Road", None, None, "Springfield", "IL", "62701", None, None),
    ("list_b", 3, "Ωμέγα", "1 Nowhere Lane", None, None, "Nowhere", "ZZ", "99999", None, None),
    # list_c: row 1200 sorts after row 999 numerically
    ("list_c", 999, "Umbrella", "1 Hill Dr", None, None, "Raccoon", "MO", "65000", None, None),
    ("list_c", 1200, "Umbrella", "1 Hill Drive", None, None, "Raccoon", "MO", "65000", None, None),
]

EXPECTED_STATUS = {
    "list_a-001": ("duplicate_of_crm", "10"),
    "list_a-002": ("duplicate_of_crm", "2"),
    "list_a-003": ("duplicate_within_file", "list_a-002"),
    "list_a-004": ("new", None),
    "list_a-005": ("new", None),
    "list_a-006": ("new", None),
    "list_a-007": ("new", None),
    "list_a-008": ("duplicate_within_file", "list_a-007"),
    "list_b-001": ("duplicate_of_crm", "4"),
    "list_b-002": ("duplicate_cross_file", "list_a-007"),
    "list_b-003": ("new", None),
    "list_c-999": ("new", None),
    "list_c-1200": ("duplicate_within_file", "list_c-999"),
}


def frames(spark):
    return (
        spark.createDataFrame(MASTER, CRM_COMPANY),
        spark.createDataFrame(LISTS, INCOMING_LIST),
        spark.createDataFrame(ALIASES, COMPANY_ALIAS),
    )
