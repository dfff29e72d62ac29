SELECT * FROM returns_detail
