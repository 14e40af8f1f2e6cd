"""Writers: versioned all-or-nothing table publishing and the JDBC sink."""
