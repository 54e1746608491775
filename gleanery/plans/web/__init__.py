"""Site-agnostic extraction of links, tables, fields and articles from web pages."""
