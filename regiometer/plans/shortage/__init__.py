"""Housing shortage indicators from workbooks whose layout varies by year."""
