"""Driver roster reports: identities, assignments and change history."""
