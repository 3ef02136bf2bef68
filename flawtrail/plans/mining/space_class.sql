-- One character of Unicode white space.
'[\t-\r\x1c-\x1f\x85\p{Z}]'
