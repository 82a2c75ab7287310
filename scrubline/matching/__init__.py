"""Entity resolution: duplicate ids, fuzzy supplier matches and customers with multiple accounts."""
