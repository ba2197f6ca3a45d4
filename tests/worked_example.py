"""Test data for a fictional five-employee company, with one seat per business rule edge case."""

EMPLOYEES = [
    ("E1", "Ada", "ada@example.com", "Sales", "Active"),
    ("E2", "Ben", "ben@example.com", "Sales", "Terminated"),
    ("E3", "Cy", "cy@example.com", "HR", " terminated "),
    ("E4", "Di", "di@example.com", None, "Active"),
    ("E5", ' Eve, "Jr."\né\\ ', "eve@example.com", "HR", "Active"),
]

SUBSCRIPTIONS = [
    ("S01", "E1", "crm", 45, "Active", "2023-11-05"),
    ("S02", "E1", "chat", 8, "Active"),
    ("S03", "E1", "video", 15, "Active"),
    ("S04", "E2", "crm", 45, "Active"),
    ("S05", "E2", "chat", 8, "Active"),
    ("S06", "E3", "charts", 70, "Active"),
    ("S07", "E4", "chat", 8, "Active"),
    ("S08", "E5", "charts", 70, "ACTIVE"),
    ("S09", "E5", "chat", 8, "Active"),
    ("S10", "E5", "video", 15, "Active"),
    ("S11", "E5", "crm", 45, "Active"),
    ("S12", "E1", "charts", 70, "Cancelled"),
    ("S13", "E4", "video", 15, "Active"),
    ("S14", "E1", "wiki", None, "Active"),
]

USAGE_LOGS = [
    ("S01", "E1", "crm", "2024-11-01", 0),
    ("S02", "E1", "chat", "2024-12-20", 4),
    ("S03", "E1", "video", "2024-12-21", 5),
    ("S04", "E2", "crm", "2024-01-15", 0),
    ("S05", "E2", "chat", None, None),
    ("S06", "E3", "charts", "2024-12-22", 20),
    ("S07", "E4", "chat", "2024-12-05", 1),
    ("S08", "E5", "charts", "2024-09-01", 0),
    ("S09", "E5", "chat", "2024-12-10", -1),
    ("S10", "E5", "meetings", "2024-09-02", 0),
    ("S12", "E1", "charts", "2024-08-01", 0),
    ("S13", "E4", "video", None, None),
    ("S14", "E1", "wiki", "2024-10-01", 0),
    ("S99", "E1", "crm", "2024-12-01", 3),
    ("S99", "E1", "crm", "2024-12-02", 3),
]

HISTORY = [
    ("S01", "E1", "crm", "2023-11-01", 9),
    ("S01", "E1", "crm", "2023-12-01", 3),
    ("S01", "E1", "crm", "2024-01-01", 0),
    ("S01", "E1", "crm", "2024-10-01", 1),
    ("S01", "E1", "crm", "2024-11-01", 1),
    ("S04", "E2", "crm", "2023-11-01", 0),
    ("S04", "E2", "crm", "2024-01-01", 2),
    ("S11", "E5", "crm", "2023-11-01", 4),
    ("S11", "E5", "crm", "2023-12-01", None),
    ("S11", "E5", "crm", "2024-01-01", 0),
    ("S02", "E1", "chat", "2024-01-31", 1),
    ("S02", "E1", "chat", "2024-02-01", 1),
    ("S02", "E1", "chat", "2024-02-01", 1),
    ("S98", None, "crm", "2023-10-01", 7),
]

TABLES = {
    "employees": EMPLOYEES,
    "subscriptions": SUBSCRIPTIONS,
    "usage_logs": USAGE_LOGS,
    "historical_usage_logs": HISTORY,
}
