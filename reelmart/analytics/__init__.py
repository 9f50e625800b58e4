"""Reports on genres, people, companies and audiences."""
