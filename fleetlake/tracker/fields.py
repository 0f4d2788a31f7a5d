"""Column paths for the tracker's custom fields."""

STORY_POINTS = "issue_fields.customfield_10002"
EPIC_KEY = "issue_fields.customfield_10005"
EPIC_NAME = "issue_fields.customfield_10006"
ENVIRONMENT = "issue_fields.customfield_11115.value"
