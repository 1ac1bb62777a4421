"""Writers: text and delimited folders, catalog and JDBC tables, topics and count histories."""
