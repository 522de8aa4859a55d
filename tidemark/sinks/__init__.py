"""Writers: versioned tables, object stores, CSV chunks and table setup."""
