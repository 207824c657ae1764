"""DataFrame-to-DataFrame jobs over typed books: postings, balances, statements, reports, audits,
migration, submissions and views."""
