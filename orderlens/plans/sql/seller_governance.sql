-- uses: seller_segments
SELECT * FROM seller_segments
