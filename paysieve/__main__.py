from paysieve.cli import main

main()
