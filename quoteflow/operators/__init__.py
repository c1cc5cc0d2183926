"""DataFrame operators: conforming rules, dimensions, facts, findings, gates and KPIs."""
