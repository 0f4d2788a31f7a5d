"""Issue-tracker marts: sprints, issues, status history and flow reports per board."""
