"""What jobs need from their surroundings: a session, shared storage and concurrent actions."""
